"""Readers and writers for the warehouse, CSV folders, databases and scratch storage."""
