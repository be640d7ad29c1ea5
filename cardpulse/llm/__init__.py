"""Text preparation for language-model training: deduplication, filters, scoring and packing."""
