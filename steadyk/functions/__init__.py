"""Column expressions and NumPy helpers that tasks apply to a single Arrow batch."""
