"""Operators that prepare a text corpus for language model training; see this package's README.md.

Code that runs inside tasks is pickled by value, so executors do not need txflow installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
