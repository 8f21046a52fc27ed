"""Domain-independent DataFrame operators that scale to very large groups."""
