"""Entry point. Run with ``python -m galeworks``, or pass this file to ``spark-submit``."""

import sys

from galeworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
