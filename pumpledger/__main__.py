"""CLI entry point for ``python -m pumpledger`` and ``spark-submit``."""

import sys

from pumpledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
