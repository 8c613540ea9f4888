"""Incremental jobs on Structured Streaming: raw files arrive as a stream of batches."""
