"""Readers: the landed tables, CSV snapshot bodies, flat files and the topic backlog."""
