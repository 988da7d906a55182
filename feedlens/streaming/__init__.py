"""Structured Streaming: payload decoding, ingestion into cleaned tables and
live reports kept current as micro-batches arrive."""
