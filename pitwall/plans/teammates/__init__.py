"""Comparisons between teammates, which control for differences in car performance."""
