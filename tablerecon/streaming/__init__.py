"""Structured Streaming jobs over a change feed or a file manifest.

Every job reads its source as a stream, keeps its progress in a checkpoint
under the shared folder, and writes through idempotent sinks, so a stopped
job resumes from the last committed micro-batch and a replayed micro-batch
changes nothing. The final result equals the batch computation over the
whole input, however the input is split into micro-batches.
"""
