"""Column expressions: value parsing, dates, hashing draws and the payout curve."""
