"""CLI entry point for the corpus jobs: ``python -m crosstally.llm JOB --data-dir FOLDER``."""

import sys

from crosstally.catalog import get_package_jobs
from crosstally.cli import main

if __name__ == "__main__":
    sys.exit(main(jobs=get_package_jobs("llm")))
