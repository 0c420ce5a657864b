"""Approximate aggregations using sketches whose size does not grow with the data."""
