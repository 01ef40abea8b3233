"""Entry point for ``python -m pagetrawl`` and ``spark-submit``."""

import sys

from pagetrawl.cli import main

if __name__ == "__main__":
    sys.exit(main())
