"""Column expressions: cell cleaning, dates, names and rounding."""
