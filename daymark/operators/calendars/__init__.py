"""Holiday calendar generation and queries."""
