"""Build, repair and score the keyed holiday table."""
