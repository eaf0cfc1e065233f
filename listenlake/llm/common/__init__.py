"""Shared utilities for the training data operators."""
