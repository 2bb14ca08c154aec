"""Column expressions for time, geometry, field parsing and trip attributes."""
