"""Incremental versions of the listing, quote and trend-score jobs (Structured Streaming).

Each job reads a landed table as a stream and keeps its progress in a checkpoint
folder. Processed listings and quote answers go to file sinks that record committed
batches. Trend-score state is a streaming aggregation whose per-batch changes are
appended idempotently. A stop and restart neither loses nor repeats rows.
"""
