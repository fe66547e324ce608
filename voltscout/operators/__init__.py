"""DataFrame-to-DataFrame transformations.

Operators that take grouping columns process each group independently.
"""
