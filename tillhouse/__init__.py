"""A PySpark e-commerce data warehouse: ingestion, cleaning, quality checks, marts and models."""
