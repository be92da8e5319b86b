"""``python -m quire``: run a named job (see ``quire.cli``)."""

import sys

from quire.cli import main

sys.exit(main())
