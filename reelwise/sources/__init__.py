"""Readers and writers for file formats, stored tables and the shared scratch directory."""
