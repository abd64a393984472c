"""CLI entry point for ``python -m tillcast`` and spark-submit."""

from tillcast.cli import main

if __name__ == "__main__":
    main()
