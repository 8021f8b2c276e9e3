"""Streaming jobs that process data incrementally, with exactly-once results across restarts."""
