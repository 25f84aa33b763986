"""Column expressions for row image cells, log positions, timestamps, JSON values and geometries."""
