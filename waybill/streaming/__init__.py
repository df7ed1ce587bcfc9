"""Streaming pipelines that apply the batch business rules as data arrives.

These streams use no watermarks, because late-arriving scans must still be processed. Every sink upserts
absolute values by key, so replaying a micro-batch after a failure is idempotent.
"""
