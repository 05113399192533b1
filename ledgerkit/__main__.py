"""``python -m ledgerkit``: the command line of :mod:`ledgerkit.cli`."""

import sys

from ledgerkit.cli import main

sys.exit(main())
