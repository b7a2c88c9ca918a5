"""Makes the package runnable with ``python -m`` and ``spark-submit``."""

import sys

from claimtide.cli import main

if __name__ == "__main__":
    sys.exit(main())
