"""Structured Streaming jobs over the request log, the crawler feed and arriving corpus lines.

All jobs checkpoint their progress, so a restart continues where the last committed
micro-batch ended.  Sinks are exactly-once: either Spark's file sink (its commit log
lists the files of each batch) or ``foreachBatch`` writes into a folder named after
the batch id, which a replayed batch overwrites instead of appending to.
"""
