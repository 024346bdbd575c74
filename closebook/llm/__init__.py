"""Operators for preparing LLM training corpora: filtering, deduplication, mixing, tokenization and search.

Nothing else in closebook imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the third-party libraries but not closebook itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
