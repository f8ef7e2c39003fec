"""Structured Streaming jobs that update tables incrementally.

Each job accepts a trigger interval ``every``, such as ``"10 minutes"``, to run in the background;
without it, the job processes the available input and returns. Checkpoints are stored in the
warehouse, so jobs resume where they stopped. Late sales are always accepted, so there are no
watermarks.
"""
