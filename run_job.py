"""Starts the command-line jobs from any folder: ``spark-submit run_job.py ingest --help``."""

import sys

from tidemark.jobs import main

if __name__ == "__main__":
    sys.exit(main())
