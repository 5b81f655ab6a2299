"""Structured Streaming jobs that consume the topic: the raw-table writer,
the rollup indexer and the dashboard refresher."""
