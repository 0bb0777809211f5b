"""Apply feed records in order, incrementing an item's version only when its values change."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, struct, when

from daymark.functions.columns import first_match, floor_to_multiple
from daymark.operators.holidays.feed import with_item_keys
from daymark.operators.holidays.items import ITEM_KEY, STORE, with_derived_attributes
from daymark.operators.joins import lookup_join
from daymark.operators.keyed import get_latest_per_key
from daymark.operators.ordering import with_preceding_max
from daymark.sources.tables import conform_to_schema

UPDATABLE_COLUMNS = ("holiday_type", "is_fixed")
OUTCOME_COLUMNS = ("inserts", "updates", "unchanged", "conflicts")

# Record ids are unique, so this also bounds the number of records per slice.
_IDS_PER_SLICE = 1 << 16


def apply_revisions(records: DataFrame, store: DataFrame) -> DataFrame:
    """Return each key's latest record, resulting version and outcome counts, given distinct, valid records.

    After a record is applied, the item holds that record's values, unless the item is unversioned and so read-only.
    Each outcome can therefore be derived from the previous record, without a sequential replay.
    """
    payload = struct(*UPDATABLE_COLUMNS)
    stored = col("_stored")
    previous = col("_previous")
    keyed_records = with_item_keys(records).drop("publisher", "published_at")
    sequenced = with_preceding_max(
        keyed_records,
        ITEM_KEY,
        floor_to_multiple("record_id", _IDS_PER_SLICE),
        ["record_id"],
        struct("record_id", payload.alias("says")),
        "_previous",
    )
    is_unversioned = stored.isNotNull() & stored["item_version"].isNull()
    current = when(is_unversioned | previous.isNull(), stored["says"]).otherwise(
        previous["says"]
    )
    outcome = first_match(
        [
            (current.isNull(), "inserts"),
            (current == payload, "unchanged"),
            (is_unversioned, "conflicts"),
        ],
        default="updates",
    )
    stored_state = store.select(
        *ITEM_KEY, struct(payload.alias("says"), "item_version").alias("_stored")
    )
    classified = lookup_join(sequenced, stored_state, ITEM_KEY).select(
        *keyed_records.columns, "_stored.item_version", outcome.alias("_effect")
    )
    outcome_counts = {
        name: count_if(col("_effect") == name) for name in OUTCOME_COLUMNS
    }
    base_version = when(col("inserts") > 0, 1).otherwise(col("item_version"))
    return (
        get_latest_per_key(classified, ITEM_KEY, ["record_id"], **outcome_counts)
        .withColumn("item_version", (base_version + col("updates")).cast("int"))
        .drop("_effect")
    )


def build_revised_items(revisions: DataFrame, store: DataFrame) -> DataFrame:
    """Build full rows for the items that ``apply_revisions`` inserted or updated. Updates preserve all other columns."""
    is_new = col("inserts") > 0
    revised_columns = [*UPDATABLE_COLUMNS, "item_version", "last_updated"]
    updates = revisions.filter(~is_new & (col("updates") > 0)).select(
        *ITEM_KEY, *revised_columns
    )
    return conform_to_schema(
        with_derived_attributes(revisions.filter(is_new)), STORE
    ).unionByName(store.drop(*revised_columns).join(updates, ITEM_KEY))
