"""Readers and writers: tables, CSV, listings, census responses and versioned folders."""
