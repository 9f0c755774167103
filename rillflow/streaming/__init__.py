"""Structured Streaming jobs and the per-key state behind running aggregates on streams."""
