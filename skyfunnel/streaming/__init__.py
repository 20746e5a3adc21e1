"""Structured Streaming versions of the incremental jobs.

Sources are file streams over a landing folder. Every query keeps its
progress in a checkpoint folder; sinks are either Spark's file sink (exactly
once through its commit log) or ``foreachBatch`` writers that store each
micro-batch under its batch id, so a batch replayed after a restart
overwrites its own output instead of adding to it.
"""
