"""Structured Streaming jobs that incrementally update stored results as input arrives.

Each job has a ``start_*`` function, which takes a streaming DataFrame from any source, and a ``read_*``
function for the stored result. Restarting a job with the same output directory resumes it.

The jobs do not use watermarks, because late data must never be dropped. Writes are idempotent: results are
upserted as absolute values or tagged with their batch ID, so a retried batch is not double-counted.
"""
