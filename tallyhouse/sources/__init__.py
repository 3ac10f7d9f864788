"""Readers and writers for tables, CSV files, message topics, logs and databases."""
