"""Entry point for `python -m salesloom` and spark-submit."""

import sys

from salesloom.cli import main

sys.exit(main())
