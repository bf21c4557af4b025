"""Readers and writers for tables and their metadata records."""
