"""Entry point for ``python -m airledger`` and ``spark-submit``."""

import sys

from airledger.cli import main

sys.exit(main())
