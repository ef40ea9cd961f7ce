"""Column expressions, and the NumPy distance helpers that run inside tasks."""
