"""Entry point for ``python -m tradesieve`` and ``spark-submit``."""

import sys

from tradesieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
