"""Entry point for ``python -m bondrecon`` and ``spark-submit``."""

import sys

from bondrecon.cli import main

sys.exit(main())
