"""Operators that prepare a text corpus for training a language model."""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors only need NumPy, Arrow and xxhash.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
