"""CLI entry point for ``python -m steadyk`` and ``spark-submit``."""

import sys

from steadyk.cli import main

if __name__ == "__main__":
    sys.exit(main())
