"""Structured Streaming forms of the jobs.

Every stream job writes each micro-batch with ``foreachBatch`` into its own
``batch_id=N`` folder, overwriting it, so a batch replayed after a failure or
restart replaces its earlier attempt instead of duplicating rows.  State lives
in the checkpoint; a restart resumes from it.  Rows matching an optional
``heartbeat`` predicate only advance event time (a finished or idle source
sends one far in the future so the last windows and timers close) and are
otherwise ignored.
"""
