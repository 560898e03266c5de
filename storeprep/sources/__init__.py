"""Readers for the raw tables: sales feed, CSV uploads, camera folders and label files."""

from .tables import read_table

__all__ = ["read_table"]
