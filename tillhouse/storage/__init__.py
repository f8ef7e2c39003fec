"""Parquet warehouse storage: snapshots and tables that tolerate interrupted writes."""
