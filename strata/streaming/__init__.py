"""Applying warehouse loaders to each micro-batch of a stream."""

from strata.streaming.loader import BatchTable, load_stream, run_available

__all__ = ["BatchTable", "load_stream", "run_available"]
