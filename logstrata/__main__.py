"""CLI entry point for ``python -m logstrata`` and ``spark-submit``."""

import sys

from logstrata.cli import main

if __name__ == "__main__":
    sys.exit(main())
