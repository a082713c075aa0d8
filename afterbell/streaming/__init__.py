"""Structured Streaming jobs that incrementally update the lake's tables.

Each job produces the same tables as its batch counterpart, regardless of row order, micro-batch boundaries or
restarts. Precedence is determined by column values, so late data is never dropped.
"""
