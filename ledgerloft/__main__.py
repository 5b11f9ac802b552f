"""CLI entry point for `python -m ledgerloft` and spark-submit."""

import sys

from ledgerloft.cli import main

if __name__ == "__main__":
    sys.exit(main())
