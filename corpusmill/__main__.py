"""``python -m corpusmill --config run.json``: validate a run configuration, then ingest and export every source."""

import sys

from corpusmill.plans.run import main

if __name__ == "__main__":
    main(sys.argv[1:])
