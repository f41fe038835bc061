"""sensorgrid: multi-sensor time-series analytics on Spark.

Phone and watch sensor exports are loaded into a long table of timed channel
values, aligned on a dense 100 ms grid per recording, cleaned, cut into sliding
windows and turned into per-window features; the feature matrix then feeds
selection, leakage-aware splits, model fitting and evaluation.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans and distributes the work.  Python workers take
Arrow batches or groups where NumPy is much faster, as for window features and
filters.
"""

__version__ = "0.1.0"

# Python code that runs inside tasks (window features, filters and Gram
# partials) is shipped with each task by value, so executors need no copy of
# this package installed.
import sys as _sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
