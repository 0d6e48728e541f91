"""Model versions, champions, run records and promotion decisions."""
