"""CLI entry point for ``python -m linkledger`` and ``spark-submit``."""

import sys

from linkledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
