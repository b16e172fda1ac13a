"""CLI entry point: ``python -m chartroom.llm <job> --input FOLDER --output FOLDER``."""

from chartroom.cli import main
from chartroom.jobs import discover_jobs
from chartroom.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
