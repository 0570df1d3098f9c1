"""Column -> Column expressions: text cleaning, id and date extraction, label rendering."""
