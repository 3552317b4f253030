"""Readers and writers: review trees, archives, CSV and stored tables."""
