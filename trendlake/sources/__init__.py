"""Readers for the stored tables, landed CSV and catalogued tables."""

from trendlake.sources.tables import Tables

__all__ = ["Tables"]
