"""Generic distributed operators, independent of the library domain.

Each assumes the data may be heavily skewed and avoids sending all rows of a hot key to a single task.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need Shelfmark installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
