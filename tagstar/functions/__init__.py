"""Column expressions: fingerprints, calendar parts, status, strict text parsing."""
