"""Bulk writes to the operational tables, with their validation rules and audit logs."""
