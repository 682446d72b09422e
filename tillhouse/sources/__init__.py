"""Reading and writing: CSV files, feeds with changing headers, stored tables and the catalog."""
