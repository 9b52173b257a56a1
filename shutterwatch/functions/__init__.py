"""Column expressions for text, arrays, numbers, timestamps, geometry and JSON."""
