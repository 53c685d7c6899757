"""Run a job with ``python -m hearthscore``, or pass this file to ``spark-submit``."""

import sys

from hearthscore.cli import main

if __name__ == "__main__":
    sys.exit(main())
