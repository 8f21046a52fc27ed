"""Driver career statistics, and results aggregated by nationality and circuit."""
