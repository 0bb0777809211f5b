"""Time zone operators: UTC offsets, zone records and coordinate-to-zone lookups."""
