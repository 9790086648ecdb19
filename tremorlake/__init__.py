"""Earthquake statistics on Spark: a batch layer, a speed layer and lookups that merge the two."""

__version__ = "0.1.0"
