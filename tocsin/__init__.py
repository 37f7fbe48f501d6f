"""Tocsin: Spark pipelines for public-warning alert time series, forecasting and model serving."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so executors need numpy, pandas
# and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
