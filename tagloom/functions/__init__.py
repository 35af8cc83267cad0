"""Column expressions for text, labels, scores and numbers."""
