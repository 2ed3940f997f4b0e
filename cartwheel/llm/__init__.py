"""Text corpus operators: filtering, deduplication, formatting and packing of documents for language model training."""
