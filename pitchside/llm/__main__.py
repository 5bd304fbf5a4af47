"""CLI entry point for the corpus jobs: ``python -m pitchside.llm JOB --data DIR [--save DIR]``."""

from pitchside.cli import main
from pitchside.jobs import get_module_jobs
from pitchside.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
