"""Structured Streaming jobs over landing files: the recurring incremental
sales load and the per-file waste quality monitor."""
