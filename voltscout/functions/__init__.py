"""Column expression builders.

Each function takes and returns Spark SQL expression strings, so they can be composed in ``selectExpr``,
``where``, ``F.expr`` and ``spark.sql``. All expressions are evaluated in the JVM.
"""
