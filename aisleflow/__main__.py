"""Entry point for ``python -m aisleflow`` and ``spark-submit``."""

import sys

from aisleflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
