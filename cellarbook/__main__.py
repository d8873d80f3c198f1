"""CLI entry point. Run ``python -m cellarbook``, or pass this file to spark-submit."""

import sys

from cellarbook.cli import main

sys.exit(main())
