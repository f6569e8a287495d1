import sys

from gridprep.cli import main

sys.exit(main())
