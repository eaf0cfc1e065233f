"""Data quality checks that validate stored tables against their integrity constraints."""
