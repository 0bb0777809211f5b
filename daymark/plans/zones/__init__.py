"""Time zone lookups and zone record maintenance."""
