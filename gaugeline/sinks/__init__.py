"""Data sinks. All writes raise on failure, and table writes are idempotent."""
