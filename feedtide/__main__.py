"""CLI entry point for ``python -m feedtide`` and ``spark-submit``."""

import sys

from feedtide.cli import main

if __name__ == "__main__":
    sys.exit(main())
