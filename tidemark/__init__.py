"""tidemark: keyed event streams and the changing tables derived from them, on Spark.

The library treats a landed message topic (partition, offset, key, value,
record time) as the unit of input and offers the operators a streaming
application is built from -- decoding with quarantine, latest-value tables,
running and windowed aggregates with late-data handling, interval and as-of
joins, sessions and periodic snapshots -- as plain ``DataFrame -> DataFrame``
functions.  Jobs in :mod:`tidemark.plans` compose them into the order, word,
message and purchase applications; :mod:`tidemark.streaming` runs the same
logic incrementally with checkpoints.
"""

__version__ = "0.1.0"
