"""Structured Streaming jobs with checkpointed, exactly-once table sinks."""
