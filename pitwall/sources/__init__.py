"""Utilities for reading source files and tables, and for writing results safely."""
