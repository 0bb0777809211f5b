"""Find spelling variants of holiday names for editors to adopt as aliases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from daymark.functions.columns import alias_columns
from daymark.functions.text import normalize_alphanumeric, trigrams
from daymark.operators.joins import lookup_join, salted_join
from daymark.operators.similarity import find_similar_pairs
from daymark.session import materialize

ALIAS_SIMILARITY = 0.5

_SCOPE_KEY = ["calendar_id", "country"]
_NAME_KEY = [*_SCOPE_KEY, "holiday_name"]


def count_name_usage(store: DataFrame, feed: DataFrame) -> DataFrame:
    """Count the stored items and distinct feed records that use each name, per calendar and country."""
    occurrences = store.select(_NAME_KEY).union(
        feed.select("record_id", *_NAME_KEY).distinct().select(_NAME_KEY)
    )
    return occurrences.dropna().groupBy(_NAME_KEY).agg(count("*").alias("uses"))


def propose_aliases(names: DataFrame, threshold: float = ALIAS_SIMILARITY) -> DataFrame:
    """Return the name pairs within each calendar and country whose trigram similarity meets ``threshold``.

    The less frequent name becomes the alias; on a tie, the first in code point order is the preferred name. Names that
    differ only in case, spacing or punctuation share a normalized form and have similarity 1. Names without a letter
    or digit are excluded.
    """
    names = materialize(
        names.withColumn("form", normalize_alphanumeric("holiday_name")).filter(
            "form != ''"
        ),
        "used-names",
    )
    spelling_counts = names.groupBy(*_SCOPE_KEY, "form").agg(
        count("*").alias("spellings")
    )
    # Materialize so that the nondeterministic IDs stay stable.
    forms = materialize(
        spelling_counts.withColumn("set_id", monotonically_increasing_id()),
        "name-forms",
    )
    similar_pairs = find_similar_pairs(
        forms.withColumn("pieces", trigrams("form")), _SCOPE_KEY, threshold
    )
    form_pairs = similar_pairs.union(
        forms.filter("spellings > 1").select("set_id", "set_id", lit(1.0))
    )

    names_with_ids = lookup_join(names, forms, [*_SCOPE_KEY, "form"], "inner").select(
        "set_id", struct(*_NAME_KEY, "uses")
    )
    pairs_with_left_name = materialize(
        lookup_join(
            names_with_ids.toDF("left_id", "left"), form_pairs, ["left_id"], "inner"
        ),
        "alias-halves",
    )
    left, right = col("left"), col("right")

    def build_sort_key(name: Column) -> Column:
        return struct(
            (-name["uses"]).alias("rarity"), name["holiday_name"].alias("name")
        )

    is_left_preferred = build_sort_key(left) < build_sort_key(right)
    preferred = when(is_left_preferred, left).otherwise(right)
    alias = when(is_left_preferred, right).otherwise(left)
    output_columns = {
        **{name: left[name] for name in _SCOPE_KEY},
        "alias_name": alias["holiday_name"],
        "preferred_name": preferred["holiday_name"],
        "similarity": col("similarity"),
        "alias_uses": alias["uses"],
        "preferred_uses": preferred["uses"],
    }
    return (
        salted_join(
            pairs_with_left_name,
            names_with_ids.toDF("right_id", "right"),
            ["right_id"],
            "left",
            "right",
        )
        .filter((col("left_id") != col("right_id")) | is_left_preferred)
        .select(*alias_columns(output_columns))
    )
