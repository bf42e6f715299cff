"""Column expressions for dates and times, strict text parsing and 24-hour arrays."""
