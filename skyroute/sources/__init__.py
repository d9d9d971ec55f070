"""Readers and writers: source tables, bronze, landing CSV, catalog tables."""
