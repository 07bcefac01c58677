"""Operators that prepare text corpora for training language models: scoring, filtering, deduplication and packing.

Nothing else in courtcast imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
