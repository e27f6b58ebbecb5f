"""Column expressions used by the incident models; all run inside Spark's codegen."""
