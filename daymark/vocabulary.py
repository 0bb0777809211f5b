"""Codes, names and limits used by the business rules."""

from typing import NamedTuple

# Countries supported by the service. GB is accepted as an alias for UK.
COUNTRY_NAMES = {
    "AU": "Australia",
    "UK": "United Kingdom",
    "GB": "United Kingdom",
    "DE": "Germany",
    "US": "United States",
    "CA": "Canada",
    "NZ": "New Zealand",
    "FR": "France",
    "IT": "Italy",
    "ES": "Spain",
}
COUNTRY_ALIASES = {"GB": "UK"}

# Countries with curated feeds; records for other countries fail validation.
CURATED_COUNTRIES = ("AU", "UK", "DE")

# The country whose holidays are tracked per state, and its state codes.
FEDERAL_COUNTRY = "AU"
STATES = ("NSW", "VIC", "QLD", "WA", "SA", "TAS", "ACT", "NT")

# The region code for nationwide holidays, and the minimum number of states for a holiday to count as national.
NATIONWIDE = "ALL"
MIN_STATES_FOR_NATIONAL = 6

HOLIDAY_TYPES = ("public", "bank", "observance")

# Holidays that every state observes on the same day.
NATIONAL_HOLIDAYS = (
    "New Year's Day",
    "Australia Day",
    "Good Friday",
    "Easter Saturday",
    "Easter Monday",
    "Anzac Day",
    "Christmas Day",
    "Boxing Day",
)

# Lookups are limited to this many years before or after the current year.
LOOKUP_YEARS = 10


class Tier(NamedTuple):
    """A subscription tier's daily, monthly, per-second and concurrent call limits."""

    daily: int
    monthly: int
    per_second: int
    concurrent: int


# Subscription tiers. Callers without a known tier get the default one.
UNLIMITED = -1
DEFAULT_TIER = "free"
TIERS = {
    "free": Tier(daily=1_000, monthly=10_000, per_second=10, concurrent=5),
    "starter": Tier(daily=10_000, monthly=200_000, per_second=50, concurrent=20),
    "growth": Tier(daily=50_000, monthly=1_000_000, per_second=200, concurrent=50),
    "enterprise": Tier(
        daily=UNLIMITED, monthly=UNLIMITED, per_second=1_000, concurrent=200
    ),
}
