"""Column expressions: tokenising, string hashing, text rendering, CSV fields, UTF-8."""
