"""Metering, API key maintenance, limit audits and service levels."""
