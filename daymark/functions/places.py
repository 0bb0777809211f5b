"""Column expressions for country codes and holiday region lists."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_intersect,
    array_max,
    array_size,
    lit,
    sort_array,
    transform,
    upper,
    when,
)

from daymark.functions.columns import (
    ColumnOrName,
    column,
    null_to_false,
    null_to_zero,
    translate,
)
from daymark.vocabulary import COUNTRY_ALIASES, COUNTRY_NAMES, NATIONWIDE, STATES


def country_code(country: ColumnOrName) -> Column:
    """Normalize a country to its stored code by uppercasing it and resolving aliases."""
    code = upper(country)
    return translate(code, COUNTRY_ALIASES, code)


def country_name(
    code: ColumnOrName, known_codes: Iterable[str] = COUNTRY_NAMES
) -> Column:
    """Look up the country name, or return null if the code is not in ``known_codes``."""
    return translate(
        code, {known_code: COUNTRY_NAMES[known_code] for known_code in known_codes}
    )


def nationwide_regions() -> Column:
    """Return the region list for a nationwide holiday."""
    return array(lit(NATIONWIDE))


def is_nationwide(regions: ColumnOrName) -> Column:
    """Check whether the region list explicitly contains the nationwide code."""
    return null_to_false(array_contains(regions, NATIONWIDE))


def applies_everywhere(regions: ColumnOrName) -> Column:
    """Check whether a holiday applies to all regions. True for a null list, false for an empty one."""
    return column(regions).isNull() | is_nationwide(regions)


def applies_to_region(regions: ColumnOrName, region: Column) -> Column:
    """Check whether a holiday applies to ``region``. A null ``region`` matches every holiday."""
    return (
        region.isNull()
        | applies_everywhere(regions)
        | null_to_false(array_contains(regions, region))
    )


def sorted_or_nationwide(regions: ColumnOrName) -> Column:
    """Sort the non-null regions, keeping duplicates. Fall back to the nationwide list if there are none."""
    sorted_regions = sort_array(array_compact(regions))
    return when(array_max(regions).isNotNull(), sorted_regions).otherwise(
        nationwide_regions()
    )


def state_count(regions: ColumnOrName) -> Column:
    """Count the distinct states in the region list."""
    return array_size(array_intersect(regions, lit(list(STATES))))


def count_non_uppercase(regions: ColumnOrName) -> Column:
    """Count the region codes that differ from their uppercase form."""
    return null_to_zero(
        array_size(F.filter(regions, lambda region: region != upper(region)))
    )


def uppercase_regions(regions: ColumnOrName) -> Column:
    """Convert every region code to uppercase."""
    return transform(regions, lambda region: upper(region))


def invalid_regions(regions: ColumnOrName) -> Column:
    """Return the sorted, distinct, non-null codes that are neither a state nor the nationwide code."""
    return sort_array(array_except(regions, lit([*STATES, NATIONWIDE, None])))
