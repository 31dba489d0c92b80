"""NumPy kernels that run inside a Spark task on a single block of vectors.

These modules have no dependencies on the rest of the library and are pickled by value with each task, so executors
only need NumPy and PyArrow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
