"""Structured Streaming versions of the continuous jobs.

What a stream must remember -- ids already audited, samples already stored --
is kept as keys in Spark's state store, so a micro-batch never reads back what
earlier ones wrote.  ``foreachBatch`` then hands each micro-batch to the same
DataFrame code that the batch jobs use and writes it to a new
``batch_id=N/attempt=...`` folder, followed by a commit mark.  A batch retried
after a failure writes a fresh attempt and readers take the latest committed
one, so nothing is deleted, nothing half-written is read, and a restart resumes
from the checkpoint without losing or repeating rows.
"""
