"""Prepare text and embeddings for training language models: cleaning, deduplication, mixing and tokenizing."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
