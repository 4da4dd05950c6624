"""Training corpus preparation: filtering, deduplication, tokenization and packing. See this package's README.md."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
