"""Operators that prepare a text corpus for training a language model.

They take a DataFrame of documents with ``doc_id`` and ``text`` columns. Each operator selects the
columns it needs before adding its own, so extra input columns never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
