"""Readers and writers: raw tables, layer tables, Bronze landing and CSV reports."""
