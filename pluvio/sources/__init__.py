"""Readers for stored tables, landed feed pages and ingest requests."""

from pluvio.sources.tables import TableFolder, SCHEMAS

__all__ = ["TableFolder", "SCHEMAS"]
