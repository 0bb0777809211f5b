"""Token-bucket configuration for API keys.

Each key's bucket refills at a constant rate up to its capacity, and a call consumes one token if available.
Amounts are in millionths of a token and times are in microseconds to avoid rounding errors.
"""

from dataclasses import dataclass

UNITS_PER_TOKEN = 1_000_000


@dataclass(frozen=True)
class UsagePlan:
    """Throttling limits: a sustained ``rate`` in calls per second and a maximum ``burst`` size."""

    rate: int = 100
    burst: int = 200

    def __post_init__(self) -> None:
        if self.rate < 1 or self.burst < 1:
            raise ValueError("Rate and burst must be at least 1.")

    @property
    def capacity(self) -> int:
        """Bucket capacity, in millionths of a token."""
        return self.burst * UNITS_PER_TOKEN

    @property
    def slot_micros(self) -> int:
        """Slot duration: the longest interval in which a bucket refills by at most its capacity minus one token."""
        return max(1, (self.capacity - UNITS_PER_TOKEN) // self.rate)

    @property
    def refill_micros(self) -> int:
        """Time needed to fully refill an empty bucket."""
        return -(-self.capacity // self.rate)


STANDARD_PLAN = UsagePlan()
