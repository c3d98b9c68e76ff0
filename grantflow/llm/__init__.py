"""Preparing training text for language models: deduplication, filtering, masking, mixing, tokens and packing.

Each module holds one operator on DataFrames; ``jobs`` binds them to landed tables.
"""
