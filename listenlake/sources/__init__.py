"""Readers and writers for stored tables, delivered files, the change log and SQL databases."""
