"""Customer analytics based on transaction-level data."""
