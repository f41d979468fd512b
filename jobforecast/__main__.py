"""CLI entry point for ``python -m jobforecast`` and ``spark-submit``."""

import sys

from jobforecast.cli import main

if __name__ == "__main__":
    sys.exit(main())
