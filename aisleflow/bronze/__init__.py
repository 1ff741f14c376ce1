"""Bronze layer: raw data ingested from landed files, with lineage columns."""
