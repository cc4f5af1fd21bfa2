"""Operators that prepare text for training language models.

The functions that run inside Spark's Python workers are shipped with each
job, so the workers need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
