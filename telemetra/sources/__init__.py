"""Readers for envelope logs and the small lookup tables beside them."""
