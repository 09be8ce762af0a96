"""Incremental jobs: landed rows, files and page responses taken up as they arrive.

Every stream here runs with ``trigger(availableNow=True)`` and a checkpoint: a run processes all
that has landed since the previous run, then stops, so a scheduled job gets the same exactly-once
bookkeeping as a long-running one. Streams write to Parquet file sinks (exactly once across
restarts); work that needs the whole stored table, such as the upsert, then runs as a batch step
over the newly committed rows, with the stored table and its load record as the only state.
No watermark is used: revisions of any age still apply.
"""
