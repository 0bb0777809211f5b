"""Operators for logs, metrics, alarms and load run history."""
