"""CLI entry point for the corpus jobs: `python -m tagloom.llm JOB DATA_DIR [options]`."""

from tagloom.cli import main
from tagloom.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
