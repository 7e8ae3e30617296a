"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with them, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
