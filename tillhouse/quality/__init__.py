"""Data quality audits for the source input, the deliveries and the loaded warehouse."""
