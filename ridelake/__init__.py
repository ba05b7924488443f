"""Ride-event analytics on Spark.

Decodes JSON and Avro ride topics into an append-only rides table, sets
malformed messages aside, derives calendar columns and city, hourly and
driver metrics, serves filter and slice queries over the rides table, and
publishes tables back to a topic. Every operator is a DataFrame function, so
the same code runs over batch tables and streams.
"""

__all__ = ["schemas", "session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python UDFs defined in this package travel to executors by value, so
# workers need not have the package installed; shipping it with
# --py-files works as well.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
