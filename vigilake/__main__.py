import sys

from vigilake.cli import main

sys.exit(main())
