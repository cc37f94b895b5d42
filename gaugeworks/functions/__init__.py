"""Column expressions: parsing, rounding, labels, timestamp arithmetic and geometry."""
