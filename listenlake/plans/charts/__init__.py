"""Current state derived from change logs: chart leaderboards, profile records and session keys."""
