"""Continuous jobs built on Structured Streaming.

Each job is a function that starts a streaming query from a source frame and
returns it; the ``run_*`` helpers drive a query over everything available and
stop, which is how the jobs are replayed over archived input.
"""
