"""CLI entry point for ``python -m duebook``."""

import sys

from duebook.cli import main

sys.exit(main())
