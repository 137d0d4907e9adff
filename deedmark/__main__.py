"""Entry point for `python -m deedmark` and `spark-submit`."""

import sys

from deedmark.cli import main

if __name__ == "__main__":
    sys.exit(main())
