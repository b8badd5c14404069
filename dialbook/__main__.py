"""Entry point for ``python -m dialbook`` and ``spark-submit``."""

import sys

from dialbook.cli import main

sys.exit(main())
