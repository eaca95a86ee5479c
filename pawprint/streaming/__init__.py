"""Incremental loads: landed files read as streams, each micro-batch merged in turn.

Each stream uses ``foreachBatch`` with a checkpoint in the job's workspace. A batch is
staged and snapshotted under an id derived from the stream's batch number, so a batch
that is replayed after a failure rewrites exactly the same output.
"""
