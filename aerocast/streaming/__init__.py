"""Structured Streaming jobs: the live reading job that fans each
micro-batch out to the raw, feature, dead-letter and prediction tables, and
the poll-and-publish job.  Both are stateless: every micro-batch is
processed in ``foreachBatch`` with the same DataFrame operators the batch
jobs use, and every sink write is idempotent per micro-batch id, so a
restart from the checkpoint neither loses nor repeats a row."""
