"""The listening star schema, its daily data mart and reports."""
