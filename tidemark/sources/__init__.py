"""Readers for the event tables, delivered text batches and JDBC databases."""
