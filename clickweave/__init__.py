"""clickweave: clickstream analytics on Spark DataFrames.

Page views and unique visitors in event-time windows, running per-key
aggregates and changelogs, watermarks and timer-driven reports, stream routing,
word counts, SQL views and functions, data layout, and connectors for text,
CSV, message-broker records and JDBC tables.  Every operator is a plain
``DataFrame -> DataFrame`` function; the ``plans`` package wires them into
named jobs over a folder of Parquet tables, and ``streaming`` holds the
Structured Streaming forms.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python workers (per-task maps, grouped pandas steps,
# stateful processors) are shipped by value, so executors need not have this
# package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["session"]
