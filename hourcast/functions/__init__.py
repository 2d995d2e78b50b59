"""Column expressions: parsers, text cleaning, calendar features and scenario keys."""
