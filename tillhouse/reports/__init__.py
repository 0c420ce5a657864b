"""Dashboard tables for stores, staff, products, customers and baskets, built from deduplicated sales."""
