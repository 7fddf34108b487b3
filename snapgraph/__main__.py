"""Entry point for ``python -m snapgraph`` and ``spark-submit``."""

import sys

from snapgraph.cli import main

if __name__ == "__main__":
    sys.exit(main())
