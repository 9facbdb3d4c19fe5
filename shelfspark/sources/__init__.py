"""Readers and writers: input tables, landed files, settings files, CSV and the product table."""
