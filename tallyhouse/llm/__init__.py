"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. Its code is pickled by value, so executors need
only the third-party dependencies, not this library or the tokenizer files.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
