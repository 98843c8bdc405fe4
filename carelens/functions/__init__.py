"""Column-level helpers: time, order keys, text and the business rules."""
