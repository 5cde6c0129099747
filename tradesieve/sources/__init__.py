"""Readers and writers for the drop folder, input datasets and stored tables."""
