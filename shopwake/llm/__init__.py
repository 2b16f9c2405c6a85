"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Pickle by value so the operators' array code ships with each task and executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
