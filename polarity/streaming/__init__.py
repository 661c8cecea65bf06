"""Structured Streaming jobs: ingesting line files and scoring review events.

Each job reads its source as a file stream with a fixed schema, does its
per-batch work in ``foreachBatch`` and writes every micro-batch to a folder
named by the batch id, overwriting it on replay.  With the stream's
checkpoint that makes every batch count exactly once across stops and
restarts.  Results that depend on the whole stream (corpus positions, the
latest version of a review, running totals) are derived from the written
batches, so they never depend on how input fell into micro-batches.
"""
