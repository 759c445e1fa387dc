"""Entry point for ``python -m meterbook`` and for spark-submit."""

import sys

from meterbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
