"""Readers, writers and the generator of uncertain-point tables."""
