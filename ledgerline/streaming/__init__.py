"""Structured Streaming jobs: change ingest, daily rollups, correlation, profiles.

Every job reads its input with ``readStream`` and a declared schema, writes
through a checkpointed sink and can be stopped and restarted without losing
or doubling rows: micro-batch writes go to folders named by batch id and are
overwritten when a batch is replayed, and readers merge the folders.
"""
