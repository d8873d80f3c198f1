"""Operators that turn a raw text corpus into training data for language models.

They take *documents*: any DataFrame with a ``text`` column and, where a unique key is needed, an integer ``doc_id``.
Nothing else in the library imports this package. Its task code is pickled by value, so executors need its
third-party dependencies installed, but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
