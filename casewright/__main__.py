"""Entry point for ``python -m casewright`` and for ``spark-submit``."""

import sys

from casewright.cli import main

sys.exit(main())
