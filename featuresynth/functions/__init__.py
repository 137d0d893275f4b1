"""Column expressions: text typing, rounding, JSON fields, keys and seeded uniforms."""
