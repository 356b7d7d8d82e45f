"""Readers and writers of the sales tables, CSV files and delivered feeds."""
