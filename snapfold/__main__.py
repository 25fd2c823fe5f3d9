"""CLI entry point for ``python -m snapfold`` and ``spark-submit``."""

import sys

from snapfold.cli import main

if __name__ == "__main__":
    sys.exit(main())
