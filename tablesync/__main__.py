"""The entry point for `python -m tablesync` and `spark-submit`."""

import sys

from tablesync.cli import main

if __name__ == "__main__":
    sys.exit(main())
