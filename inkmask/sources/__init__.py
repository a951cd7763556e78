"""Readers and writers for archive tables, file directories, output tables and scratch storage."""
