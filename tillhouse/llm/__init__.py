"""Text preprocessing for LLM training: filtering, deduplication, scoring, mixing, formatting and packing."""
