"""Operators that turn a crawled text corpus into language-model training data.

Nothing else in the library imports this package.  Its task functions are pickled by value, so Python
workers need numpy, pyarrow and the tokenizer packages, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
