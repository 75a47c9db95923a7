"""Clickstream metrics on Spark.

Batch and streaming jobs over an e-commerce event log: sliding-window view
leaderboards, distinct active users per hour of day, purchase frequency
buckets and customer spend deciles, published as chart documents.

Subpackages:

- ``sources``: declared schemas and readers for the event archive, the raw
  event topic and the chart topics.
- ``functions``: column expressions (time units, labels, chart documents).
- ``operators``: DataFrame-to-DataFrame building blocks and end-to-end queries.
- ``plans``: jobs that take a data folder, run a query and write its output.
- ``streaming``: Structured Streaming forms of the same queries.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
