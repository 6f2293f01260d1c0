"""Structured Streaming jobs.

Every job runs with a checkpoint kept beside its output and writes each
micro-batch idempotently under its batch id (a retried batch overwrites
its own folder), so a restart neither skips nor double counts.  The
rollups have calendar buckets of any lateness, which ``window()`` cannot
express (months, Monday weeks) and append mode cannot finalise, so the
grouping runs per micro-batch in ``foreachBatch`` and readers merge the
partial results.
"""
