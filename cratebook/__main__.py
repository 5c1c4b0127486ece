"""CLI entry point for `python -m cratebook`."""

import sys

from cratebook.cli import main

if __name__ == "__main__":
    sys.exit(main())
