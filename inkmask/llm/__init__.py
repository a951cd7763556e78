"""Operators that prepare a corpus as training data for language models.

They accept any DataFrame with an integer key and a text column. Nothing else in the library depends on them.
"""
