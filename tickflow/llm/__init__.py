"""Operators that prepare web-scale text for training language models.

Functions of this package that run inside tasks travel with the job by value, so
executors need Python and its libraries, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
