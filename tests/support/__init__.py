"""Unoptimized reference implementations of the library's logic, plus test data."""
