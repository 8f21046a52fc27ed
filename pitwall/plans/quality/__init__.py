"""Data quality: validating raw files, quarantining invalid records and auditing tables."""
