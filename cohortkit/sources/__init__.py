"""Readers and writers for input tables, CSV deliveries and job output folders."""
