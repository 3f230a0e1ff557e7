"""Transaction-risk analytics on Spark, from CSV ingestion to money-laundering risk scores."""

__version__ = "0.1.0"
