"""CLI entry point for ``python -m tallypoint``."""

import sys

from tallypoint.cli import main

sys.exit(main())
