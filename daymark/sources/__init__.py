"""Readers for input tables and fetched documents, and writers for output tables."""
