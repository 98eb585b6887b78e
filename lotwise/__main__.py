"""Entry point for `python -m lotwise`."""

import sys

from lotwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
