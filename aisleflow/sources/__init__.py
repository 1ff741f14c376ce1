"""Data sources: ingest specs, file discovery, file format readers and archived feeds."""
