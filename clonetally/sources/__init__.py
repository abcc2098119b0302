"""Readers and writers for tables, sequence files and output directories."""
