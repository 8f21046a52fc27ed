"""Staff data: monthly feed ingestion, employee history and department metrics."""
