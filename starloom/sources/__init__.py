"""Readers: landed tables, delivered CSV files and the JSON object lake."""
