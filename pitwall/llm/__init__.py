"""Operators that turn a raw text corpus into training data for language models.

Nothing else in pitwall depends on this package. Its code is pickled by value with each task, so
executors need only numpy, pyarrow, pandas, xxhash and tokenizers installed, not pitwall itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
