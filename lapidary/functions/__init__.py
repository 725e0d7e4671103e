"""Column expressions: cleansing, keys, dates, JSON, URLs and fuzzy scores."""
