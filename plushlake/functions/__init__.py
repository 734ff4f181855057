"""Column expressions: parsing, safe casts and the shop's business rules."""
