"""Entry point for ``python -m reelcare`` and ``spark-submit``."""

import sys

from reelcare.cli import main

if __name__ == "__main__":
    sys.exit(main())
