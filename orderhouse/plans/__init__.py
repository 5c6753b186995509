"""Retail jobs built from the generic operators."""
