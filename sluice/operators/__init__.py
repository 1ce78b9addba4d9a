"""DataFrame-to-DataFrame building blocks of the ingestion and text jobs."""
