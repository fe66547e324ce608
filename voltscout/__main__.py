"""CLI entry point for ``python -m voltscout`` and ``spark-submit``."""

from voltscout.cli import main

if __name__ == "__main__":
    main()
