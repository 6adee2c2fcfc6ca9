"""Structured Streaming: file-stream sources and stateful streaming jobs."""
