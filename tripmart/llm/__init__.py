"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame and returns it with additional columns, one row per input row.
Input columns with the same name as an output column are replaced; others pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task. Executors need numpy, pandas,
# pyarrow and xxhash, but don't need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
