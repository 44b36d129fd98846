"""Batch jobs that combine sources and operators to update stored data."""
