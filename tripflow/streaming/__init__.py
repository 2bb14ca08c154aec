"""Structured Streaming jobs over file sources, their sinks, and replay of recorded feeds."""
