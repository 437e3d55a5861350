"""Entry point for ``python -m crosstally`` and for ``spark-submit``."""

import sys

from crosstally.cli import main

if __name__ == "__main__":
    sys.exit(main())
