"""Entry point for `python -m riskloom` and spark-submit."""

import sys

from riskloom.cli import main

sys.exit(main())
