"""Column expressions: calendar arithmetic, temperature ranges, NaN-aware means, text formats."""
