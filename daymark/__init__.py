"""Holiday calendars, business days, time zones and API usage analytics on Apache Spark."""

__version__ = "0.1.0"
