"""Reusable DataFrame transformations for the layers and analyses."""
