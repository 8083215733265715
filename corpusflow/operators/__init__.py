"""DataFrame operators of the store: corpus changes, queries, ingest, embedding,
search, retrieval, task reports and task messages."""
