"""Column expressions, and the NumPy arithmetic that tasks apply to blocks of points."""
