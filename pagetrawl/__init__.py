"""Index, rank and search a collection of linked wiki pages with Spark."""

import sys

from pyspark import cloudpickle

# Pickle the Arrow UDFs by value, so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
