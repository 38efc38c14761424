"""Operators for preparing text corpora: cleaning, deduplication, scoring and packing."""
