"""CLI entry point for the corpus queries: ``python -m reelcare.llm JOB DATA_DIR [options]``."""

import sys

from reelcare.cli import main

if __name__ == "__main__":
    sys.exit(main(modules=["reelcare.llm.queries"]))
