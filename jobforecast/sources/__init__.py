"""Readers and writers for declared tables, CSV directories and results on shared storage."""
