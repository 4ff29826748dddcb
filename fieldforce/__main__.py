import sys

from fieldforce.cli import main

sys.exit(main())
