"""Corpus preprocessing for language model training: filtering, deduplication and tokenization.

Documents are rows with `doc_id` and `text`. Operators select only the columns they need, so extra
input columns never collide with internal ones. Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
