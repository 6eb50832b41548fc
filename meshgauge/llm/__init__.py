"""Operators that prepare a text corpus for training language models.

Nothing else in meshgauge depends on this package. See its ``README.md`` for an overview.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need meshgauge installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
