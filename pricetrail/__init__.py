"""Extract typed stock quotes, apartment offers and their price history from stored web pages."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the few helpers that run in Python workers with their tasks, so the package
# doesn't have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
