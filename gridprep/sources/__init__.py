"""Readers and writers for packages, delivered files and result tables."""
