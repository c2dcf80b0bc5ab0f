"""Column-level building blocks: status codes, shift deadlines, minutes, rounding."""
