"""Readers for file tables, dated layouts and JDBC databases."""
