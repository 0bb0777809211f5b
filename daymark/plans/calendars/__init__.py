"""Batch jobs for holiday and business-day queries."""
