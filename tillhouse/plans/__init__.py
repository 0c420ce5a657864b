"""Warehouse table definitions, expressed as DataFrame transformations with no I/O."""
