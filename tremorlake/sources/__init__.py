"""Readers and writers for CSV downloads, stored views, the message topic and scratch space."""
