"""``python -m riskloom``: list or run the jobs (see :mod:`riskloom.cli`)."""

import sys

from riskloom.cli import main

sys.exit(main())
