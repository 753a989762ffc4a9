"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with ``doc_id`` and ``text``; embeddings have ``vec_id`` and ``embedding``.
Additional columns are ignored or passed through, regardless of their names. See README.md in this
directory for a description of the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
