"""Structured Streaming versions of the incremental jobs.

Every stream keeps its progress in a checkpoint folder, so a restart resumes
where it stopped.  Sinks are ``foreachBatch`` writers that replace the partitions
of their own batch id, so a replayed batch never adds rows twice.
"""
