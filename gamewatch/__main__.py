"""CLI entry point for ``python -m gamewatch`` and ``spark-submit gamewatch/__main__.py``."""

import sys

from gamewatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
