"""Structured Streaming jobs: the producer (feed files to topic) and the consumer (topic to the
raw and clean sinks)."""
