"""Column expressions: text cleaning and n-grams, keys, calendar days and map shading."""
