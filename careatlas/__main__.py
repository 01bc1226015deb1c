"""Entry point for ``python -m careatlas`` and for ``spark-submit``."""

import sys

from careatlas.cli import main

if __name__ == "__main__":
    sys.exit(main())
