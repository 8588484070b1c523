"""Command-line interface for the corpus jobs: ``python -m spindlewatch.llm JOB DATA_DIR [options]``."""

from spindlewatch.cli import discover_jobs, main
from spindlewatch.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
