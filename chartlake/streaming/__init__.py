"""Structured Streaming jobs: per-run ingestion of landed feed documents
(:mod:`chartlake.streaming.feeds`) and running aggregates over appended raw
loads and fact snapshots (:mod:`chartlake.streaming.aggregates`)."""
