"""SQL expression builders and small NumPy helpers that run on executors."""
