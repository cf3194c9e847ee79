"""Reusable DataFrame transformations for the catalog, reviews and feed."""
