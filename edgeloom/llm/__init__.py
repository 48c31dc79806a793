"""Operators that prepare text corpora for training language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text``. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
