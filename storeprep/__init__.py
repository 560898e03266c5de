"""storeprep: Spark jobs that prepare shop sales records and camera frames for model training.

The package is a set of functions from DataFrames to DataFrames, plus jobs that read the raw
tables from a folder, write their outputs and return what they wrote. Importing it starts no
Spark session; every function takes the caller's session or DataFrames.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks (frame decoding, feature extraction) are shipped by value, so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

