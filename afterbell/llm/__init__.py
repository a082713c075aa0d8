"""Text preprocessing for LLM training: filtering, deduplication, decontamination, formatting and packing."""
