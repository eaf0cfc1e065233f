"""Estimates and predictions from the listening history."""
