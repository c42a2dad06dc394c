"""Makes the package runnable with ``python -m liftlake`` and ``spark-submit``."""

import sys

from liftlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
