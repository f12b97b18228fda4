"""Text corpus preprocessing for language model training. Nothing else in Shelfmark imports this package."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need Shelfmark installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
