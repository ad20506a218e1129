"""Column expressions: calendar arithmetic, geometry, strict JSON parsing and weather formulas."""
