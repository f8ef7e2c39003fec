"""Sources and sinks for sales data: CSV files, JSON documents and SQL databases."""
