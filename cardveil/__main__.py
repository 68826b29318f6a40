"""CLI entry point for ``python -m cardveil`` and ``spark-submit``."""

import sys

from cardveil.cli import main

if __name__ == "__main__":
    sys.exit(main())
