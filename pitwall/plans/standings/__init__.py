"""Race results, season standings and long-term dominance rankings."""
