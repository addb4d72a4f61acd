"""Readers for the flow tables, message archives, landed lines and feature files."""

from flowlens.sources.tables import read_table

__all__ = ["read_table"]
