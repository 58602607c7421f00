"""Corpus preprocessing for language model training: filtering, deduplication, mixing and packing.

Operators read only the columns they explicitly reference, so other columns can have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
