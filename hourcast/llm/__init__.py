"""Operators that prepare training text: filters, deduplication, decontamination, masking and packing."""
