"""Structured Streaming versions of the feed's jobs.

Every stream reads its table incrementally from a folder, keeps its progress in
a checkpoint under the shared folder and writes through an exactly-once sink
(the file sink's commit log) or an idempotent per-batch write keyed by batch
id, so a restart neither loses nor repeats rows. Streams run with
``availableNow`` triggers in the jobs here, and with processing-time triggers
when run continuously.
"""
