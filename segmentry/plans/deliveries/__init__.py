"""Validation and ingestion of delivered text files."""
