"""shopstream: real-time e-commerce analytics on Spark.

From raw app logs and captured database changes the library computes daily
active devices, revenue by day and hour, coupon-abuse alerts, an enriched and
searchable sale-detail table, dashboard reports and event-time window
aggregates.  Every operator is a plain ``DataFrame -> DataFrame`` function
that runs in batch; the jobs in :mod:`shopstream.streaming` run the same
operators on Structured Streaming with checkpoints and replay-safe sinks.
"""

__version__ = "0.1.0"
