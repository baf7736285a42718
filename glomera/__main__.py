"""CLI entry point for ``python -m glomera`` and spark-submit."""

from glomera.cli import main

if __name__ == "__main__":
    main()
