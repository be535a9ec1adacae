"""Column expressions for the text, numbers, dates and file names found in statements."""
