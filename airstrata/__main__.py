"""Entry point for ``python -m airstrata`` and ``spark-submit``."""

import sys

from airstrata.cli import main

if __name__ == "__main__":
    sys.exit(main())
