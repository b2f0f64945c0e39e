"""Operators that prepare text and vectors for training language models.

Each module holds one operator with its own interface, and a ``*_from_dir`` function that
applies it to the tables of a folder. Nothing else in the package imports this subpackage.

Every operator treats a missing text as an empty one, keeps every row it is given, and
gives the same result on every run.
"""

import sys

from pyspark import cloudpickle

# Python functions travel to the executors by value, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
