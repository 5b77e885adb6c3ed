"""Readers and writers for input files, store tables and databases."""
