"""Structured Streaming ingestion of export files as they land."""
from docflat.streaming.totals import RegistryTotals

__all__ = [
    "RegistryTotals",
]
