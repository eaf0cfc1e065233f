"""Operational metrics from database statement counters, request logs and sales."""
