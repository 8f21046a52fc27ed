"""Incremental updates that apply deliveries of new and corrected rows to stored tables."""
