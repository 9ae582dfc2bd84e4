"""Structured Streaming versions of the feed-driven jobs.

Each stream de-duplicates what must count once with checkpointed state and
writes every micro-batch's contribution into its own folder of a result
table, named by the batch id. A batch replayed after a restart rewrites the
same folder, so the table is exactly-once; the current result is an
aggregation over the table, which also updates earlier windows when late
rows arrive.
"""
