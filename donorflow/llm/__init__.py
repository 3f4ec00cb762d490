"""Operators that prepare text for language-model training: filters, deduplication, masking, mixing and formatting."""
