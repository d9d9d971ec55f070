import sys

from skyroute.cli import main

sys.exit(main())
