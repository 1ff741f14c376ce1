"""End-to-end pipelines, from landed files to serving tables."""
