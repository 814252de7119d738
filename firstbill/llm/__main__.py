"""CLI entry point for the corpus jobs: ``python -m firstbill.llm JOB DATA_DIR [options]``."""

import sys

from firstbill.cli import main
from firstbill.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(catalog={job.__name__: job for job in JOBS}))
