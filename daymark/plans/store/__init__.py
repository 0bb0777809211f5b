"""Validation, repair and maintenance jobs for the keyed holiday table.

Jobs declare their edits, and the table's next version rewrites only the affected countries and years.
"""
