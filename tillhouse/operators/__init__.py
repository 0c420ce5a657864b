"""Relational operators that handle heavily skewed keys."""
