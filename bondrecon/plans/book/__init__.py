"""Reports that use only the book: active bonds, data quality checks and exposure."""
