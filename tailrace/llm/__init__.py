"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need NumPy and PyArrow but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
