"""eventlearn: entity -> event -> item -> tag feature pipelines and learners on Spark.

Functions that run inside Python workers (tree growing, scoring, stream state)
live in this package.  It registers itself with PySpark's pickler so those
functions travel to executors by value: workers need NumPy, pandas and
xxhash, but not a copy of this package on their path.
"""

import sys as _sys

try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):  # older pickler: ship the package with --py-files
    pass
