"""Study report tables: outcomes, drug survival, treatment histories and approximate aggregates."""
