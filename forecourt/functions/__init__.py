"""Column expressions for text, numbers, dates and bands. All are native Spark expressions."""
