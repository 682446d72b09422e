"""Data quality checks for validating source data before it is used in reporting."""
