"""Structured Streaming versions of the ledger and shop jobs.

Sources are folders where extracts land as parquet files.  Every query keeps its
progress in a checkpoint folder, so a stop and restart neither loses nor repeats
input.  Output written from ``foreachBatch`` goes to folders named by batch id and
is overwritten when a batch is replayed, which makes replays harmless.
"""
