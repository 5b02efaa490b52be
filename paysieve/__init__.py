"""Payment fraud analytics on Apache Spark: file ingestion, transaction scoring, explainability and monitoring."""

__version__ = "0.1.0"
