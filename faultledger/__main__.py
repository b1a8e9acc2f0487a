"""CLI entry point for ``python -m faultledger`` and ``spark-submit faultledger/__main__.py``."""

import sys

from faultledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
