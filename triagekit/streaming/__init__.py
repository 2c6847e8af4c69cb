"""Structured Streaming jobs.

Every job reads files as a stream with a declared schema, keeps its progress
in a checkpoint folder (so a stopped job restarts where it left off), and
writes through ``foreachBatch`` into locations keyed by the micro-batch id,
so a batch replayed after a failure overwrites its own output instead of
adding to it.
"""
