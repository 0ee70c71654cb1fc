"""Column expressions for text, identifiers, dates, prices and chart labels."""
