"""Structured Streaming jobs over a landing folder.

Rows can arrive days late and must not be dropped, so no stream uses a watermark. State keyed by
date is kept in date-partitioned tables, and all other state in Spark's state store. When late data
can change a result, the micro-batch appends a revision, and revisions are merged on read.
Every write is either committed once per micro-batch or idempotent, so a stream can restart
without losing or duplicating rows.
"""
