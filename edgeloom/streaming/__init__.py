"""Structured Streaming jobs that incrementally update graph tables from edge and change streams."""
