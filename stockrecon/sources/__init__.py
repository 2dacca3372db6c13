"""Readers for the raw extracts, landed JSON documents and JDBC databases."""
