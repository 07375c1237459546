import sys

from changelake.cli import main

sys.exit(main())
