"""Preparation of language-model training data: cleaning, deduplication, mixing, sharding, formatting."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with each job; nothing has to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
