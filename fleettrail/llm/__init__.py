"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer `doc_id` and a string `text`. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so Spark ships this package's code with each task and executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
