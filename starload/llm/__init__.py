"""Operators that turn a raw text corpus into training data for language models.

Each operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``, and returns one
row per input row. Other columns pass through unless overwritten by an output column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
