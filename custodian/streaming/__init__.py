"""Structured Streaming jobs: incremental ingestion, silver streams, running
summaries and the restartable master-data update."""
