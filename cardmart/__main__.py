"""CLI entry point for ``python -m cardmart`` and ``spark-submit``."""

import sys

from cardmart.cli import main

sys.exit(main())
