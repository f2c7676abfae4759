"""Preparing text corpora for training language models.

Every operator takes DataFrames and plain parameters and returns DataFrames.
Functions that run inside tasks are pickled by value, so executors need not
have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
