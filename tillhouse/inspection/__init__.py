"""Intermediate results of the warehouse jobs, for tracing an unexpected value to its source."""
