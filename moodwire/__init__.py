"""News analytics on Spark: ingest stories, classify their sentiment and publish daily metrics."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run in Python workers by value, so they are serialized with each task
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
