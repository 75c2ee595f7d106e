"""Readers for the quote tables, the bar topic and relational tables."""
