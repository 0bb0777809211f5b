"""A linear toxicity classifier on character n-grams (based on Wang and Manning, "Baselines and Bigrams", 2012).

Features are binary n-gram indicators, so toxic content is not diluted in long texts. Each feature is scaled by its
naive Bayes log-count ratio before fitting a regularised logistic regression. This penalises n-grams that predict
either class less than uninformative ones. No features are dropped.

The model has millions of weights, too many to synchronise at every step. Instead, the examples are hash-partitioned
into *shards*, each task fits its shard by dual coordinate descent (Yu, Huang and Lin, 2011), and the fits are averaged.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, isnotnull, lit, pmod, xxhash64

from daymark.llm.rows import apply_row_udf, text_or_empty
from daymark.operators.joins import broadcast_if_small
from daymark.session import materialize, scratch_scope, ship_package

_SPACE = ord(" ")
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Dense feature vectors are split into slices of this length so that separate tasks can sum them.
_SLICE_SIZE = 1 << 17

# The intercept is modelled as a constant feature with this value, so it is regularised less than the other weights.
_CONSTANT_FEATURE = 2.0

_BISECTION_STEPS = 30


@dataclass(frozen=True)
class NGramHasher:
    """Hashes within-word n-grams of ``shortest`` to ``longest`` characters to feature indices of ``bits`` bits.

    Text is lowercased and split on ASCII punctuation and whitespace. Each word is padded with a space on both sides.
    """

    shortest: int = 3
    longest: int = 12
    bits: int = 22

    def by_length(self, text: str) -> Iterator[np.ndarray]:
        """Yield the text's feature indices for each n-gram length, including duplicates."""
        normalised = (
            f" {text.lower()} ".encode().translate(_WORD_TRANSLATION_TABLE).decode()
        )
        code_points = np.frombuffer(normalised.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        end_positions = np.flatnonzero(
            (code_points[:-1] != _SPACE) | (code_points[1:] != _SPACE)
        )
        hashes = code_points[end_positions] * _HASH_MULTIPLIER
        for length in range(2, self.longest + 1):
            end_positions += 1
            next_chars = code_points[end_positions]
            hashes = (hashes ^ next_chars) * _HASH_MULTIPLIER
            if length >= self.shortest:
                yield (hashes >> np.uint64(64 - self.bits)).view(np.int64)
            extendable = np.flatnonzero(next_chars != _SPACE)
            end_positions = end_positions[extendable]
            hashes = hashes[extendable]

    def features(self, text: str) -> np.ndarray:
        """Return the text's distinct feature indices in ascending order."""
        indices = np.sort(
            np.concatenate(
                list(self.by_length(text)), dtype=np.int32, casting="same_kind"
            )
        )
        return indices[np.diff(indices, prepend=-1) != 0]


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training."""

    # Maximum number of labelled rows per class, sampled by a hash of their IDs.
    examples_per_class: int = 20_000
    examples_per_shard: int = 2_000
    # Added to each feature's relative document frequency per class, to keep the ratios of rare features near 1.
    smoothing: float = 0.03
    penalty: float = 1e-4
    passes: int = 6
    ngrams: NGramHasher = NGramHasher()


class TrainingExample(NamedTuple):
    """A text's feature indices and its toxicity label (0 or 1)."""

    features: np.ndarray
    toxic: int


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A fitted classifier. ``weights`` holds one weight per feature, already scaled by its log-count ratio."""

    ngrams: NGramHasher
    weights: np.ndarray
    intercept: float

    def probability(self, text: str) -> float:
        """Return the probability that the text is toxic."""
        log_odds = self.intercept + self.weights[self.ngrams.features(text)].sum(
            dtype=np.float64
        )
        return float(np.exp(-np.logaddexp(0, -log_odds)))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column with the toxicity probability of each full text.

        Null and empty texts are scored from the intercept alone. Duplicate rows get the same score, and empty input
        returns an empty DataFrame.
        """
        return docs.withColumn(
            "score", apply_row_udf(self.probability, "double", col("text"))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single-row Parquet table."""
        row = {
            "weights": self.weights.astype("<f4").tobytes(),
            "intercept": self.intercept,
        }
        spark.createDataFrame(
            pa.Table.from_pylist([row | asdict(self.ngrams)])
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        row = spark.read.parquet(path).first()
        return cls(
            NGramHasher(row.shortest, row.longest, row.bits),
            np.frombuffer(row.weights, "<f4"),
            row.intercept,
        )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Draw a bounded sample and deduplicate it by text. A text is ``toxic`` if at least half of its labels are."""
    clean_labels, toxic_labels = (
        labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for label in (0, 1)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(
            broadcast_if_small(clean_labels.union(toxic_labels), 2 * max_per_class),
            "doc_id",
        )
        .groupBy("text")
        .agg((avg("toxic") >= 0.5).cast("int").alias("toxic"))
    )


def _sum_over_shards(
    examples: DataFrame,
    training: TrainingConfig,
    shard_fn: Callable[[list[TrainingExample]], np.ndarray],
) -> np.ndarray:
    """Sum the vectors ``shard_fn`` returns for each shard. Their length depends on the hash width, not the data."""

    def compute_slices(shard: pa.Table) -> pa.Table:
        rows = shard.sort_by("text").to_pylist()
        texts = (row["text"].decode(errors="replace") for row in rows)
        vector = shard_fn(
            [
                TrainingExample(training.ngrams.features(text), row["toxic"])
                for text, row in zip(texts, rows)
            ]
        )
        starts = range(0, len(vector), _SLICE_SIZE)
        values = [
            vector[start : start + _SLICE_SIZE].astype(np.float32).tobytes()
            for start in starts
        ]
        return pa.table(
            {
                "start": list(starts),
                "shard": [rows[0]["shard"]] * len(starts),
                "values": values,
            }
        )

    def sum_slices(slices: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(values, np.float32)
            for values in slices.sort_by("shard")["values"].to_pylist()
        )
        return pa.table({"start": slices["start"][:1], "values": [total.tobytes()]})

    ship_package(examples.sparkSession)
    shard_id = pmod(
        xxhash64("text"), lit(math.ceil(examples.count() / training.examples_per_shard))
    )
    totals = (
        examples.select(col("text").cast("binary"), "toxic", shard_id.alias("shard"))
        .groupBy("shard")
        .applyInArrow(compute_slices, "start bigint, shard bigint, values binary")
        .groupBy("start")
        .applyInArrow(sum_slices, "start bigint, values binary")
        .toArrow()
    )
    return np.frombuffer(
        b"".join(totals.sort_by("start")["values"].to_pylist()), np.float32
    )


def log_count_ratios(
    examples: DataFrame, training: TrainingConfig = TrainingConfig()
) -> np.ndarray:
    """Compute each feature's smoothed toxic-to-clean log-count ratio from the ``text`` and ``toxic`` columns.

    Returns all zeros unless both classes have examples.
    """
    n_features = 1 << training.ngrams.bits
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return np.zeros(n_features, np.float32)

    def count_features(shard: Sequence[TrainingExample]) -> np.ndarray:
        counts = np.zeros((2, n_features), np.float32)
        for features, label in shard:
            counts[label][features] += 1
        return counts.ravel()

    n_clean, n_toxic = _sum_over_shards(examples, training, count_features).reshape(
        2, n_features
    )
    return np.log(n_toxic / class_counts[1] + training.smoothing) - np.log(
        n_clean / class_counts[0] + training.smoothing
    )


def _solve_residual(margin: float, curvature: float) -> float:
    """Solve ``residual = sigmoid(-(margin + residual * curvature))`` by bisection."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        residual = (low + high) / 2
        low, high = (
            (residual, high)
            if math.log((1 - residual) / residual) > margin + residual * curvature
            else (low, residual)
        )
    return residual


def _fit_shard(
    shard: Sequence[TrainingExample],
    ratios: np.ndarray,
    class_weights: Sequence[float],
    training: TrainingConfig,
) -> np.ndarray:
    """Fit one shard and return ``[*weights, intercept, 1]`` times its total sample weight, for weighted averaging.

    At the optimum, the weights are the sum of the examples' scaled features, each multiplied by the example's
    *residual*: the predicted probability of the wrong class. Each coordinate step solves for one example's residual.
    """
    squared_ratios = np.square(ratios)
    total_weight = sum(class_weights[example.toxic] for example in shard)
    costs = [
        class_weights[example.toxic] / (training.penalty * total_weight)
        for example in shard
    ]
    squared_norms = [
        float(squared_ratios[example.features].sum()) + _CONSTANT_FEATURE**2
        for example in shard
    ]
    weights = np.zeros_like(ratios)
    intercept = 0.0
    residuals = [0.0] * len(shard)
    rng = np.random.default_rng(0)
    for _ in range(training.passes):
        for i in rng.permutation(len(shard)).tolist():
            (features, label), curvature = shard[i], costs[i] * squared_norms[i]
            sign = 2 * label - 1
            active_weights = weights[features]
            residual = _solve_residual(
                sign * (float(active_weights.sum()) + intercept)
                - residuals[i] * curvature,
                curvature,
            )
            step, residuals[i] = sign * costs[i] * (residual - residuals[i]), residual
            weights[features] = active_weights + step * squared_ratios[features]
            intercept += step * _CONSTANT_FEATURE**2
    return np.append(weights, np.float32([intercept, 1])) * total_weight


def train(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on ``docs`` joined to ``labels`` on ``doc_id``, with ``toxic`` (0 or 1) as the target.

    Labels with any other value or a null ID are ignored. Duplicate texts and rows are merged into one example, with
    ties labelled toxic. The sample is reweighted to the original class distribution. If either class has no examples,
    the model always predicts the smoothed fraction of toxic labels, which is 1/3 when there are no labels.
    """
    labels = labels.select("doc_id", "toxic").filter(
        col("toxic").isin(0, 1) & isnotnull("doc_id")
    )
    label_counts = {0: 0, 1: 0} | dict(labels.groupBy("toxic").count().collect())
    with scratch_scope(docs.sparkSession):
        examples = materialize(
            _sample_examples(docs, labels, training.examples_per_class),
            "toxicity-examples",
        )
        ratios = log_count_ratios(examples, training)
        if not ratios.any():
            return ToxicityModel(
                training.ngrams,
                ratios,
                math.log((label_counts[1] + 1) / (label_counts[0] + 2)),
            )
        class_weights = [
            max(n / training.examples_per_class, 1.0) for n in label_counts.values()
        ]
        fit_fn = partial(
            _fit_shard, ratios=ratios, class_weights=class_weights, training=training
        )
        sums = _sum_over_shards(examples, training, fit_fn)
    return ToxicityModel(
        training.ngrams, sums[:-2] / sums[-1], float(sums[-2] / sums[-1])
    )
