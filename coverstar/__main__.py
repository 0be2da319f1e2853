import sys

from coverstar.cli import main

sys.exit(main())
