import sys

from cardmill.cli import main

sys.exit(main())
