"""Entry point for ``python -m tidelake``; this file can also be passed to ``spark-submit``."""

import sys

from tidelake.cli import main

sys.exit(main())
