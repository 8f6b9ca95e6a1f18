"""Data I/O: schema definitions, text file ingestion, export formats and published tables."""
