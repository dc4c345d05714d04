"""Entry point for ``python -m cdcflow`` and for ``spark-submit``."""

import sys

from cdcflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
