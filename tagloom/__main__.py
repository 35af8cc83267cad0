"""CLI entry point for `python -m tagloom` and spark-submit."""

from tagloom.cli import main

if __name__ == "__main__":
    main()
