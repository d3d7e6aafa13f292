"""skytrace: aircraft position analytics on Spark.

Raw snapshot responses and keyed state messages are decoded into typed state
rows, appended to a partitioned history table, and reduced to each aircraft's
latest known position.  Viewer-facing reports (search, ground filter, list and
detail text, snapshot diffs, status records) are DataFrame transformations on
top of that live view, shared between batch jobs and Structured Streaming.
"""

__all__ = ["schema", "settings"]
