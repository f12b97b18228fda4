"""Data mining jobs that infer related books and readers, households, communities and works."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need Shelfmark installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
