"""Readers for stored tables, log streams and relational databases."""
