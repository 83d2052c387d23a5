"""Entry point for ``python -m runsheet`` and ``spark-submit``."""

import sys

from runsheet.cli import main

sys.exit(main())
