"""Readers and writers for the raw inputs and the stored tables."""

from vigilflow.sources.tables import Inputs, read_table

__all__ = ["Inputs", "read_table"]
