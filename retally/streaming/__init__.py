"""Stateful Structured Streaming jobs that consume a log and publish keyed records."""
