"""Multi-step jobs: publishing to the lake, whole ingestion runs and table materialization."""
