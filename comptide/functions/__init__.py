"""Column expressions: text, dates, numbers and HTML."""
