"""Typo correction and record linkage with full candidate recall and no all-pairs comparison within groups."""
