"""Entry point for ``python -m waybill`` and ``spark-submit``."""

import sys

from waybill.cli.main import main

sys.exit(main())
