"""The batch jobs that build the warehouse: from CSV files through bronze and silver to gold."""
