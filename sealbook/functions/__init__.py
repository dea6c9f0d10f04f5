"""Column expressions: binary fields, base58, strict JSON, claims, UTC times and ratios."""
