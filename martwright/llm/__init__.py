"""Operators that turn web pages, documents and conversations into training data for language models.

Tasks process text in Arrow batches, while Spark handles partitioning and shuffles. Task functions are pickled by
value, so executors need NumPy, PyArrow, xxhash and zstandard installed, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
