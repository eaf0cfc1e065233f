"""Partitioned, sharded and clustered table copies for selective reads."""
