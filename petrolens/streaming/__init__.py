"""Structured Streaming versions of the incremental jobs.

Every stream keeps its progress in a checkpoint folder, so a restart after a
stop resumes at the first unprocessed micro-batch.  Results are published
with ``foreachBatch`` into versioned tables whose version number is the
micro-batch id: a micro-batch replayed after a failure finds its version
already committed and changes nothing, so nothing is lost or counted twice.
"""
