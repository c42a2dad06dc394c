"""Prepare text corpora for language model training. Nothing else in the library depends on this package.

Code that runs on executors is pickled by value and shipped with each task, so executors need NumPy,
PyArrow, ``tokenizers`` and ``zstandard`` installed, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
