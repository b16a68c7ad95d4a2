"""Entry point for ``python -m staywise`` and ``spark-submit``."""

import sys

from staywise.cli import main

if __name__ == "__main__":
    sys.exit(main())
