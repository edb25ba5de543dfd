"""Structured Streaming jobs: incoming batches and statement files processed as they land."""
