"""Operators that prepare text corpora for training language models.

They take documents as a DataFrame with an integer ``doc_id`` and a ``text`` column. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize the few functions that run in Python workers by value, so that executors need only
# the third-party dependencies installed and not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
