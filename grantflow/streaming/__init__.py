"""Structured Streaming jobs over the topic backlog: table load and live monitors."""
