"""Operators that turn a large corpus into training data: filtering, deduplication, search, tokenization, sharding."""

import sys

from pyspark import cloudpickle

# Pickle the vectorized code by value with each task, so executors need the dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
