"""Batch jobs that read and publish warehouse tables."""
