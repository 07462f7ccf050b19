"""Stored tables maintained incrementally with Structured Streaming.

Registry rows can arrive years late, so streams have no watermark and late data is never dropped. Ties are
broken by ``row_no`` rather than arrival order, and every write is an idempotent upsert, so results are
independent of arrival order, micro-batch boundaries and restarts.
"""
