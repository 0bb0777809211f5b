"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source gets a *target* word count, which is first filled with as many full epochs as fit. To fill the remainder,
each document gets an exponentially distributed sampling key divided by its quality weight, so high-quality documents
tend to sort first. Documents are then selected in key order as long as each brings the source closer to its target.

Only DataFrame operations are used. The sort handles one narrow row per document, and range partitioning splits large
sources across partitions. The result is one *cutoff* key per source, so texts can be selected without shuffling them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    sequence,
    sha2,
    shiftrightunsigned,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from daymark.functions.columns import (
    pushdown_barrier,
    null_to_false,
    let,
    null_to_zero,
    translate,
    unique_column_name,
)
from daymark.llm.rows import null_safe_key, text_or_empty
from daymark.operators.joins import broadcast_if_small
from daymark.operators.ordering import with_global_index, with_exclusive_prefix_sum
from daymark.session import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NON_PROSE_PATTERN = r"[0-9#*$%&|<>{}\[\]=_^~\\]"

# Texts with fewer words than this are down-weighted proportionally.
_FULL_WEIGHT_WORDS = 50
_MIN_WEIGHT = 0.01

_UNIFORM_BITS = 52


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix."""

    # Either a mapping from source name to weight, where unlisted sources get 0, or a list of weights assigned
    # round-robin to the sources sorted by name (code point order, nulls last).
    weights: Mapping[str | None, float] | Sequence[float]
    # Total word count of the mix. Defaults to the word count of the corpus.
    words: int | None = None
    # Maximum number of times a document can appear in the mix.
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.max_epochs < 1 or (self.words or 0) < 0:
            raise ValueError(
                "A mix needs weights and at least one epoch, and nothing in it can be negative."
            )


def prose_weight(text: Column, word_count: Column) -> Column:
    """Return a quality weight of at most 1 that penalises short texts and heavily penalises digits and symbols."""
    prose_ratio = 1 - null_to_zero(
        try_divide(regexp_count(text, lit(_NON_PROSE_PATTERN)), length(text))
    )
    return prose_ratio**8 * least(word_count / _FULL_WEIGHT_WORDS, lit(1.0))


def _draw(quality: Column | None, seed: int) -> Column:
    """Return a struct of the row's null-safe source key (``pool``), word count (``size``) and sampling ``key``."""
    text = text_or_empty()
    hash_bits = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", text), 64 - _UNIFORM_BITS
    )
    exponential = -log((hash_bits + 0.5) / 2**_UNIFORM_BITS)

    def build_draw(word_count: Column) -> Column:
        weight = (
            prose_weight(text, word_count)
            if quality is None
            else nanvl(quality.cast("double"), lit(0.0))
        )
        sampling_key = exponential / greatest(weight, lit(_MIN_WEIGHT))
        return struct(
            null_safe_key("source").alias("pool"),
            word_count.alias("size"),
            sampling_key.alias("key"),
        )

    return pushdown_barrier(
        let(regexp_count(text, lit(_WORD_PATTERN)).cast("bigint"), build_draw)
    )


def _assign_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight = when(isnull("source"), weights.get(None, 0)).otherwise(
            translate("source", weights, 0)
        )
        return sources.withColumn("weight", weight.cast("double"))
    round_robin_weight = lit(list(map(float, weights)))[
        (col("position") % len(weights)).cast("int")
    ]
    return (
        with_global_index(sources, [asc_nulls_last("source")], "position")
        .withColumn("weight", round_robin_weight)
        .drop("position")
    )


def _with_targets(sources: DataFrame, total_words: int, max_epochs: int) -> DataFrame:
    """Allocate ``total_words`` by weight, redistributing the excess until no source exceeds its cap.

    Each iteration collects two sums and caps all sources that are over their limit at once.
    """
    word_cap = col("source_size") * max_epochs
    weight = col("weight")
    allocation = lit(0.0)
    prev_uncapped_weight = float("inf")
    while True:
        is_capped = allocation > word_cap
        sums = sources.agg(
            null_to_zero(F.sum(when(is_capped, word_cap))),
            null_to_zero(F.sum(when(~is_capped, weight))),
        )
        capped_words, uncapped_weight = sums.first()
        if not 0 < uncapped_weight < prev_uncapped_weight:
            return sources.withColumn(
                "target", least(allocation, word_cap.cast("double"))
            )
        allocation = (total_words - capped_words) * weight / uncapped_weight
        prev_uncapped_weight = uncapped_weight


def _key_by_pool_digest(df: DataFrame, n_sources: int, struct_name: str) -> DataFrame:
    """Pack each per-source row into the struct ``struct_name``, hashing ``pool`` to keep the row width bounded."""
    narrow_df = df.drop("source").withColumn("pool", _pool_digest(col("pool")))
    return broadcast_if_small(
        narrow_df.select(struct("*").alias(struct_name)), n_sources
    )


def _pool_digest(source_key: Column) -> Column:
    return unhex(sha2(source_key, 256))


def _compute_cutoffs(draws: DataFrame, quotas: DataFrame, n_sources: int) -> DataFrame:
    """Return each source's cutoff: the largest sampling key with at least half its words within the ``remainder``."""
    unfilled_quotas = with_exclusive_prefix_sum(
        quotas.filter("remainder > 0"), ["pool"], "source_size", "start"
    )
    budgets = _key_by_pool_digest(
        unfilled_quotas.select("pool", "start", "remainder"), n_sources, "budget"
    )
    budget = col("budget")
    sizes_by_key = draws.groupBy("pool", "key").agg(F.sum("size").alias("size"))
    candidates = materialize(
        sizes_by_key.join(budgets, _pool_digest(col("pool")) == budget.pool),
        "mix-candidates",
    )
    return (
        with_exclusive_prefix_sum(candidates, ["pool", "key"], "size", "before")
        .filter(col("before") - budget.start + col("size") / 2 <= budget.remainder)
        .groupBy("pool")
        .agg(F.max("key").alias("cut_off"))
    )


def _copies(draw: Column, quota: Column) -> Column:
    return when(
        draw["size"] > 0,
        quota.epochs + null_to_false(draw.key <= quota.cut_off).cast("int"),
    ).otherwise(0)


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix. ``quotas`` holds the size, weight, target, epochs and cutoff of each ``source``."""

    docs: DataFrame
    draw: Column
    draws: DataFrame
    quotas: DataFrame
    n_sources: int

    def _with_quota(
        self, df: DataFrame, source_key: Column, struct_name: str
    ) -> DataFrame:
        return df.join(
            _key_by_pool_digest(self.quotas, self.n_sources, struct_name),
            _pool_digest(source_key) == col(struct_name).pool,
        )

    def shares(self) -> DataFrame:
        """Return one row per document with its ``size``, number of ``copies`` and words contributed (``taken``).

        Each row also includes the ``source`` and that source's ``source_size`` and ``target``.
        """
        copies = _copies(struct("size", "key"), col("quota")).alias("copies")
        return (
            self._with_quota(self.draws, col("pool"), "quota")
            .select(
                "doc_id", "source", "size", "quota.source_size", "quota.target", copies
            )
            .withColumn("taken", col("copies") * col("size"))
        )

    def summary(self) -> DataFrame:
        """Return each source's ``target``, sampled words (``taken``) and counts of excluded and repeated documents."""
        return (
            self.shares()
            .groupBy("source", "source_size", "target")
            .agg(
                F.sum("taken").alias("taken"),
                count("*").alias("n_documents"),
                count_if(col("copies") == 0).alias("n_left_out"),
                count_if(col("copies") > 1).alias("n_repeated"),
            )
        )

    def documents(self) -> DataFrame:
        """Return each sampled row once per zero-based ``epoch`` it appears in, replacing any column of that name."""
        draw_col, quota_col = (
            unique_column_name(self.docs, name) for name in ("_draw", "_quota")
        )
        copies = _copies(col(draw_col), col(quota_col))
        return (
            self._with_quota(
                self.docs.withColumn(draw_col, self.draw), col(draw_col).pool, quota_col
            )
            .withColumn(
                "epoch", explode(when(copies > 0, sequence(lit(0), copies - 1)))
            )
            .drop(draw_col, quota_col)
        )


def plan_mix(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> MixPlan:
    """Plan how many times to include each document, by ``source`` and ``quality`` weight (default ``prose_weight``).

    Documents are never truncated, so a source misses its target by at most half a document. Rows with a null source
    are treated as a separate source. Null and empty texts have no words and are never sampled. Rows with the same
    source, id and text share a sampling key and are included or excluded together. Quality weights that are null, NaN
    or below 0.01 are treated as 0.01. If the source caps sum to less than the requested size, the mix is limited to
    that sum. Empty input produces an empty mix.
    """
    draw = _draw(quality, config.seed)
    doc_draws = docs.select("doc_id", "source", draw.alias("draw")).select(
        "doc_id", "source", "draw.*"
    )
    draws = materialize(doc_draws, "mix-draws")
    source_sizes = materialize(
        draws.groupBy("pool", "source").agg(F.sum("size").alias("source_size")),
        "mix-sources",
    )
    n_sources, corpus_words = source_sizes.agg(
        count("*"), null_to_zero(F.sum("source_size"))
    ).first()
    total_words = corpus_words if config.words is None else config.words
    quotas = (
        _with_targets(
            _assign_weights(source_sizes, config.weights),
            total_words,
            config.max_epochs,
        )
        .withColumn(
            "epochs",
            null_to_zero(floor(try_divide("target", "source_size"))).cast("int"),
        )
        .withColumn("remainder", col("target") - col("epochs") * col("source_size"))
    )
    quotas_with_cutoffs = quotas.join(
        _compute_cutoffs(draws, quotas, n_sources), "pool", "left"
    )
    return MixPlan(
        docs, draw, draws, materialize(quotas_with_cutoffs, "mix-quotas"), n_sources
    )
