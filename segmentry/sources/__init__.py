"""Readers and writers for tables, delivered text files, published files and refresh outputs."""
