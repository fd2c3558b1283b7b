"""Text corpus preparation for language model training: filtering, deduplication, mixing, sharding and packing."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run inside tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
