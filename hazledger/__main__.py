"""CLI entry point. Run `python -m hazledger`, or pass this file to `spark-submit`."""

import sys

from hazledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
