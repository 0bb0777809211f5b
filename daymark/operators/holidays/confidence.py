"""Cross-check stored holiday dates against independent sources."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    bit_count,
    bit_or,
    collect_list,
    isnotnull,
    lit,
    map_entries,
    map_from_entries,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    year,
)

from daymark.functions.columns import alias_columns, null_to_zero
from daymark.functions.text import empty_to_null, normalize_alphanumeric
from daymark.operators.holidays.items import ITEM_KEY, is_holiday
from daymark.operators.joins import lookup_join
from daymark.operators.tallies import union_all

CLAIM_COLUMNS = ["calendar_id", "country", "holiday_name", "holiday_date"]

_MATCH_KEY = ["calendar_id", "country", "_year", "_name"]


def _with_match_key(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "_year": year("holiday_date"),
            "_name": empty_to_null(normalize_alphanumeric("holiday_name")),
        }
    )


def _aggregate_source_claims(sources: Sequence[DataFrame]) -> DataFrame:
    """Aggregate claims per holiday and year into ``_heard`` (all reporting sources) and ``_claims`` (sources by date).

    Sets of sources are stored as bitmasks, so each source counts once even if it has duplicate rows, and a holiday's
    map has at most 366 entries regardless of the input size.
    """
    tagged_sources = (
        df.select(*CLAIM_COLUMNS, lit(1 << index).alias("witness"))
        for index, df in enumerate(sources)
    )
    return (
        _with_match_key(union_all(*tagged_sources))
        .dropna()
        .groupBy(*_MATCH_KEY, "holiday_date")
        .agg(bit_or("witness").alias("witnesses"))
        .groupBy(_MATCH_KEY)
        .agg(
            bit_or("witnesses").alias("_heard"),
            map_from_entries(collect_list(struct("holiday_date", "witnesses"))).alias(
                "_claims"
            ),
        )
    )


def score_confidence(store: DataFrame, sources: Sequence[DataFrame]) -> DataFrame:
    """Count the sources that confirm and dispute each stored holiday's date, and compute the fraction that confirm it.

    Each source is a DataFrame with ``CLAIM_COLUMNS``. Claims match items on calendar, country, year and name, ignoring
    case, spacing and punctuation. A source confirms an item if any of its matching claims has the item's date. If more
    sources dispute than confirm, ``suggested_date`` is the date with the most disputing sources, the earliest on a tie.
    """
    items = _with_match_key(store.filter(is_holiday() & isnotnull("country")))
    confirming_mask = null_to_zero(try_element_at("_claims", "holiday_date"))
    disputing_mask = null_to_zero("_heard").bitwiseXOR(confirming_mask)
    confirming_count = bit_count(confirming_mask)
    disputing_count = bit_count(disputing_mask)

    def build_sort_key(claim: Column) -> Column:
        return struct(
            -bit_count(claim["value"].bitwiseAND(disputing_mask)),
            claim["key"].alias("day"),
        )

    suggested_date = array_min(transform(map_entries("_claims"), build_sort_key))["day"]
    scores = {
        "confirming": confirming_count,
        "disputing": disputing_count,
        "confidence": try_divide(confirming_count, confirming_count + disputing_count),
        "suggested_date": when(disputing_count > confirming_count, suggested_date),
    }
    items_with_claims = lookup_join(
        items, _aggregate_source_claims(sources), _MATCH_KEY
    )
    return items_with_claims.select(
        *ITEM_KEY, "holiday_date", "holiday_name", *alias_columns(scores)
    )
