"""Column expressions: text cleanup, lenient parsing, banding, rounding, units, dates."""
