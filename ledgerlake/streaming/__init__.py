"""Incremental ingestion jobs on Structured Streaming.

Both jobs read new files of an input table as a stream and merge each
micro-batch into a stored table by replacing only the partitions it touches.
A batch appears in one step and the merge is idempotent, so a replayed batch (after a stop before the
checkpoint commit) or a re-delivered file leaves the same table.
"""
