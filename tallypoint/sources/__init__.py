"""Readers, writers and parsers for tables, text files and stored results."""
