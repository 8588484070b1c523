"""Readers and writers for tables, reports and intermediate results."""
