"""Operators: change detection, messages, table writes, quality checks, graphs, sketches, models."""
