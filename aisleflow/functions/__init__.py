"""Column expressions and schema helpers. All run in the JVM and support both batch and streaming DataFrames."""
