"""Text, JSON, array, range and point searches, and their supporting inverted indexes."""
