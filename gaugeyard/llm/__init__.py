"""Prepare text corpora for training language models.

Each operator selects only the columns it needs, so extra input columns never collide with its own.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
