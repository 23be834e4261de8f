"""Column expressions: JSON payload schemas, local dates, week starts, rounding."""
