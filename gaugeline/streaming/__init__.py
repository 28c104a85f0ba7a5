"""Structured Streaming queries. Each ``start_*`` function adds queries to a ``StreamRunner``."""
