"""Structured Streaming jobs: records are processed as they arrive and progress is durable.

Every job writes through a checkpoint location, so a stopped or failed query
restarts from its recorded progress: the file sink commits each micro-batch
once, and the ``foreachBatch`` sinks overwrite a folder named after the batch
id, so a batch replayed after a failure replaces its own output instead of
adding to it.
"""
