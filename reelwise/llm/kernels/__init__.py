"""Executor-side kernels that each process a single block of texts.

These modules import nothing else from the library and are pickled by value with each task, so executors do not need
the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
