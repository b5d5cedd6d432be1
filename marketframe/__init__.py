"""marketframe: market-wide equity research as Spark DataFrame jobs.

Every public function maps DataFrames to DataFrames and stays lazy; the
``plans`` package wires them to the raw tables of a data folder.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions that run on executors (the recurrence kernel, text
# scorers) are shipped by value, so executors need no installed copy.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

from marketframe.functions.columns import FEATURE_COLUMNS

__all__ = ["FEATURE_COLUMNS"]
