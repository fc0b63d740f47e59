"""Streaming jobs that update tables incrementally as trips arrive.

No watermark is used: rows arrive months late and some timestamps are decades in the future, so no
threshold would be correct. Low-cardinality aggregates use Spark's state store. Unbounded state is
kept in the output table instead, and each micro-batch reads only the months it affects.
"""
