"""``python -m funnelkit``: see ``funnelkit.cli``."""

import sys

from funnelkit.cli import main

sys.exit(main())
