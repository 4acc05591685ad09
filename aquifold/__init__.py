"""Water-use analytics on PySpark: ingestion, rules, clustering, classifiers, allocation and Bayesian networks."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers are serialized with each task and executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
