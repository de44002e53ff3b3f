"""Structured Streaming versions of the log jobs.

The log arrives as files in a landing folder, in log_seq order, possibly
with files delivered twice.  Every job:

- reads the folder with the declared log schema;
- keeps its running state (seen log_seq, counts, first rows) in Spark's
  checkpointed state store, so a stopped job resumes where it left off;
- writes either through the exactly-once file sink or through an
  :class:`~cartwise.streaming.sinks.UpsertLog`, which stores each
  micro-batch's changed rows under its batch id, so a replayed batch
  replaces its own output and the current table is the latest row per key.
"""
