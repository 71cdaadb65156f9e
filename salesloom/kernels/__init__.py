"""Python kernels that process Arrow batches on executors.

They import nothing else from this package and are pickled by value with each task, so executors
need NumPy and PyArrow but do not need salesloom installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
