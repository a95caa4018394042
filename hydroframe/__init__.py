"""Catchment analytics on Spark.

River-discharge modelling as DataFrame jobs over many gauges at once: clip
gridded weather to catchments, reduce it to daily spatial statistics, build
lagged block features and climatologies, fit and backtest one kernel
regression per gauge, issue forecasts and score their skill.

Subpackages:

* ``sources``   -- readers with declared schemas, telemetry cleaning, sinks.
* ``functions`` -- column expressions: calendar, map projection, geometry, metrics.
* ``operators`` -- DataFrame -> DataFrame building blocks keyed by station.
* ``plans``     -- end-to-end jobs that take ``(spark, root)`` and return a DataFrame.
* ``streaming`` -- Structured Streaming versions of the ingestion jobs.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Grouped Python tasks (model fitting and scoring) ship the library's functions
# to the workers by value, so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
