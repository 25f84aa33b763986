"""Change data capture and incremental ingestion as Spark jobs."""
