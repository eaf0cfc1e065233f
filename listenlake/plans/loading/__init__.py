"""Ingestion and export jobs for delivered files, operational databases and bulk-load exports.

Load jobs read the CSV and JSON files in `files_dir`, or the raw records in `load_records` if it is not set.
"""
