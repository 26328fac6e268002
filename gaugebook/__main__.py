"""CLI entry point for ``python -m gaugebook`` and ``spark-submit``."""

import sys

from gaugebook.cli import main

if __name__ == "__main__":
    sys.exit(main())
