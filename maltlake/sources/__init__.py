"""Readers and writers: the given tables, API responses, bronze, silver and gold storage."""
