"""Data quality checks on keys, values, completeness and balances, since a data lake does not enforce constraints."""
