"""The batch jobs that build the warehouse: ingest, raw layer, star schema and marts."""
