"""Operators that prepare text for language-model training: extraction, filtering, deduplication, mixing, packing."""
