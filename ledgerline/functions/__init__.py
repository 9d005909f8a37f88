"""Column expressions: score bands, event categories, parsing and masking."""
