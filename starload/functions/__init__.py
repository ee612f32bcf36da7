"""Column expressions for text cleaning, numeric parsing, calendar attributes and sales measures."""
