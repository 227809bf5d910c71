"""Structured Streaming versions of the warehouse fact, its running activity
aggregates and the lakehouse gates, with checkpointed, restartable sinks."""
