"""Approximate metrics computed from sketches that are much smaller than the source tables."""
