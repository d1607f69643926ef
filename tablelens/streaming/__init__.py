"""Incremental jobs over arriving data: Structured Streaming queries and re-runnable ingests."""
