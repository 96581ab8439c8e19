"""Coverage, totals, shares and trends."""
