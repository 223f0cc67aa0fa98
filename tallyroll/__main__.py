import sys

from tallyroll.cli import main

sys.exit(main())
