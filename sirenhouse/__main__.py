"""CLI entry point. Run with `python -m sirenhouse` or pass this file to spark-submit."""

from sirenhouse.cli import main

if __name__ == "__main__":
    main()
