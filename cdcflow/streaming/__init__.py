"""Structured Streaming jobs for sender-side ingestion and for consuming a live change feed.

Each job takes ``trigger_seconds``. With a number, the job triggers a micro-batch at that interval
until stopped. With None, it processes all available data and returns, which suits scheduled runs.
"""
