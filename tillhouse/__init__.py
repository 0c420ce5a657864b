"""A retail data warehouse on Spark: loads point-of-sale tables into landing files, staging, a fact table and marts."""

__version__ = "0.1.0"
