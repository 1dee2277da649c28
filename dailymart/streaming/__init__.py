"""Structured Streaming loads and reports.

Every stateful step is a built-in streaming aggregation or deduplication whose
state lives in Spark's state store, partitioned by its key, and every sink is a
change log written per micro-batch through `foreachBatch`, so a restart from the
checkpoint replays a batch into the same folder instead of appending it twice.
"""
