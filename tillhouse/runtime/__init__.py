"""Spark runtime utilities: sessions, file system access, concurrent actions and micro-batches."""
