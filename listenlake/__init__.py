"""PySpark ingestion, data quality, warehouse and reporting jobs for a music streaming service."""

__version__ = "0.1.0"
