"""Column expressions: parsing rating and catalog text, formatting results."""
