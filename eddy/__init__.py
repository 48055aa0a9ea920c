"""eddy: clickstream, work-item flow, one-pass summary and n-gram analytics on Spark.

Every operator is a plain function from DataFrames to a DataFrame (or, for the
streaming jobs, to a started StreamingQuery).  Operators never collect, cache or
start actions on their own; callers decide when to materialise.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few Python functions that run inside tasks (HTML paragraph text, the median
# fold) are shipped with the task by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
