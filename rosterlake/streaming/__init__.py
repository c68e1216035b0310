"""Structured Streaming jobs over page and statistic feeds."""
