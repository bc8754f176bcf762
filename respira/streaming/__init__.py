"""Structured Streaming jobs: running admission counts and continuous archive ingestion."""
