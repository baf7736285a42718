"""Column expressions: parsing of raw values, clinical formulas and diagnosis text rules."""
