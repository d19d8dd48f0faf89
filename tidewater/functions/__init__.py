"""Column expressions: strict JSON fields, ISO-8601 time, names and word tokens."""
