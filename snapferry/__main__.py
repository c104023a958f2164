import sys

from snapferry.cli import main

sys.exit(main())
