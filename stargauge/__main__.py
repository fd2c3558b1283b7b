"""CLI entry point for ``python -m stargauge`` and ``spark-submit``."""

import sys

from stargauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
