"""Whole jobs: extract, transform, load, upsert, seed and the end-to-end refresh."""
