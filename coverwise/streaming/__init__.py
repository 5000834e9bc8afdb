"""Structured Streaming jobs over the claims and roster feeds.

Sources are file streams (new Parquet files appearing in a folder); every job
keeps a checkpoint, so a restarted query resumes from the last committed
micro-batch.  Sinks are either Spark's exactly-once file sink or
``foreachBatch`` writes keyed by batch id, so a replayed batch overwrites its
own output instead of adding to it.
"""
