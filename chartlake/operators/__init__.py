"""DataFrame operators: deduplication, ingestion, models, dashboard queries,
data checks and audits."""
