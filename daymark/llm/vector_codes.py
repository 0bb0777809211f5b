"""Product quantisation of vectors, with equal-average nearest-neighbour search (based on Guan and Kamel, 1992).

Each vector is split into subvectors, and each subvector is encoded as the index of the nearest entry in its codebook.
Two ``d``-dimensional subvectors whose sums differ by ``g`` have a squared distance of at least ``g² / d``. The search
sorts the entries by sum and scans outward from the subvector's sum until this lower bound exceeds the best distance.

All arithmetic uses integers, so results do not depend on partitioning. Vectors are never shuffled: each training
iteration scans them once, and each task emits one table of partial sums the size of the codebooks.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, forall, size

from daymark.functions.columns import null_to_false, is_finite
from daymark.llm.rows import with_struct_fields
from daymark.session import ship_package

_INT64_MAX = np.iinfo(np.int64).max

# Approximate number of vector components a task processes at a time.
_BLOCK_COMPONENTS = 1 << 21


@dataclass(frozen=True)
class QuantisationConfig:
    """Product quantisation settings.

    A component ``x`` is quantised to ``floor(scale * x)``. Vectors are split into ``parts`` subvectors, each with a
    codebook of up to ``entries`` centroids.
    """

    parts: int = 16
    entries: int = 64
    rounds: int = 2
    scale: int = 256

    def __post_init__(self) -> None:
        if self.parts < 1 or not 1 <= self.entries <= 256:
            raise ValueError(
                "A code needs at least one part, and from 1 to 256 entries, which is a byte for each."
            )


class NearestEntries(NamedTuple):
    """The ``index`` and squared ``distance`` of each point's nearest entry. ``compared`` counts distances computed."""

    index: np.ndarray
    distance: np.ndarray
    compared: int


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> NearestEntries:
    """Find each point's nearest codebook entry with a vectorised search, breaking ties by lowest index.

    Each step compares every active point with the next entry below or above it, whichever is closer in sum.
    The search stops only when the lower bound strictly exceeds the best distance, so ties are never missed.
    """
    n_entries, dimension = entries.shape
    sort_order = np.argsort(entries.sum(axis=1), kind="stable")
    entry_sums = entries.sum(axis=1)[sort_order]
    point_sums = points.sum(axis=1)
    index = np.zeros(len(points), np.int64)
    distance = np.full(len(points), _INT64_MAX // dimension)
    active = np.arange(len(points))
    above = np.searchsorted(entry_sums, point_sums)
    n_comparisons = 0
    for n_visited in range(n_entries):
        below = above - n_visited - 1
        gap_below = np.where(
            below >= 0,
            point_sums[active] - entry_sums.take(below, mode="clip"),
            _INT64_MAX,
        )
        gap_above = np.where(
            above < n_entries,
            entry_sums.take(above, mode="clip") - point_sums[active],
            _INT64_MAX,
        )
        within_bound = (
            np.minimum(gap_below, gap_above) ** 2 <= distance[active] * dimension
        )
        use_above = gap_above < gap_below
        candidate = sort_order[np.where(use_above, above, below)[within_bound]]
        active = active[within_bound]
        above = (above + use_above)[within_bound]
        if not len(active):
            break
        candidate_dist = np.square(points[active] - entries[candidate]).sum(axis=1)
        best_dist = distance[active]
        is_better = (candidate_dist < best_dist) | (
            (candidate_dist == best_dist) & (candidate < index[active])
        )
        index[active[is_better]], distance[active[is_better]] = (
            candidate[is_better],
            candidate_dist[is_better],
        )
        n_comparisons += len(active)
    return NearestEntries(index, distance, n_comparisons)


def _filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(null_to_false(forall("embedding", is_finite)))


def _embedding_as_doubles() -> Column:
    return col("embedding").cast("array<double>")


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Product quantisation codebooks. ``entries`` is an integer array indexed by subvector, entry and component."""

    entries: np.ndarray
    scale: int

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Encode each ``embedding`` as a ``code`` (one byte per subvector) with its squared ``error`` in scaled units.

        Existing columns with these names are replaced, and all others are preserved. Rows are dropped if the vector is
        null or contains a null, NaN or infinity. Duplicate rows are kept, and empty input returns an empty DataFrame.
        Short vectors are zero-padded; a vector longer than the codebooks' total dimension raises an error.
        """
        ship_package(vectors.sparkSession)

        def encode_batch(batch: pa.Array) -> pa.Array:
            return pa.concat_arrays(list(map(self._codes, self._blocks(batch))))

        encode_udf = arrow_udf(encode_batch, "struct<code: binary, error: bigint>")
        return with_struct_fields(
            _filter_finite_vectors(vectors), encode_udf(_embedding_as_doubles())
        )

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector from its code, including padding, using the midpoint of each quantisation step."""
        ship_package(SparkSession.active())

        def decode_batch(codes: pa.Array) -> pa.Array:
            parts = np.arange(len(self.entries))
            midpoints = (self.entries + 0.5) / self.scale
            vectors = [
                code and midpoints[parts, np.frombuffer(code, np.uint8)].ravel()
                for code in codes.to_pylist()
            ]
            return pa.array(vectors, pa.list_(pa.float64()))

        return arrow_udf(decode_batch, "array<double>")(code)

    def sha256(self) -> str:
        """Return a hash of all entries, used to check whether two sets of codes are comparable."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a new directory as a single-row Parquet table."""
        row = {"entries": self.entries.tolist(), "scale": self.scale}
        spark.createDataFrame(pa.Table.from_pylist([row])).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load saved codebooks."""
        row = spark.read.parquet(path).first()
        return cls(np.array(row.entries, np.int64), row.scale)

    def _points(self, vectors: pa.Array) -> np.ndarray:
        """Scale and zero-pad the vectors into an integer array indexed by subvector, row and component."""
        n_parts, _, sub_dim = self.entries.shape
        lengths = vectors.value_lengths().to_numpy()
        if lengths.max(initial=0) > n_parts * sub_dim:
            raise ValueError(
                f"These codebooks are for vectors of up to {n_parts * sub_dim} components."
            )
        # Clip to this magnitude so that squared distances and gaps cannot overflow int64.
        limit = math.isqrt(_INT64_MAX // (sub_dim * max(n_parts, sub_dim))) // 2 - 1
        values = np.clip(
            vectors.flatten().to_numpy(), -limit / self.scale, limit / self.scale
        )
        scaled = np.zeros((len(vectors), n_parts * sub_dim), np.int64)
        scaled[np.arange(n_parts * sub_dim) < lengths[:, None]] = np.floor(
            values * self.scale
        )
        return np.ascontiguousarray(
            scaled.reshape(len(vectors), n_parts, sub_dim).swapaxes(0, 1)
        )

    def _blocks(self, vectors: pa.Array) -> Iterator[np.ndarray]:
        block_size = max(
            _BLOCK_COMPONENTS // (self.entries.shape[0] * self.entries.shape[2]), 1
        )
        return (
            self._points(vectors[start : start + block_size])
            for start in range(0, max(len(vectors), 1), block_size)
        )

    def _codes(self, points: np.ndarray) -> pa.Array:
        indices, distances, _ = zip(*map(nearest_entries, points, self.entries))
        codes = pa.array(
            map(bytes, np.stack(indices, axis=1).astype(np.uint8)), pa.binary()
        )
        return pa.StructArray.from_arrays(
            [codes, pa.array(sum(distances))], ["code", "error"]
        )

    def _tally(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's sum (``total``) and count (``n``) of values for each centroid component (``cell``)."""
        totals = np.zeros_like(self.entries)
        counts = np.zeros_like(self.entries)
        for batch in batches:
            for points in self._blocks(batch.column(0)):
                for part, matches in enumerate(
                    map(nearest_entries, points, self.entries)
                ):
                    np.add.at(totals[part], matches.index, points[part])
                    counts[part] += np.bincount(
                        matches.index, minlength=counts.shape[1]
                    )[:, None]
        used_cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": used_cells,
                "total": totals.ravel()[used_cells],
                "n": counts.ravel()[used_cells],
            }
        )

    def refined(self, vectors: DataFrame) -> Self:
        """Return the codebooks after one k-means iteration.

        Each entry becomes the mean of its assigned subvectors, rounded down. Unused entries are unchanged.
        """
        ship_package(vectors.sparkSession)
        partial_sums = (
            _filter_finite_vectors(vectors)
            .select(_embedding_as_doubles())
            .mapInArrow(self._tally, "cell bigint, total bigint, n bigint")
        )
        cell_totals = partial_sums.groupBy("cell").agg(
            F.sum(col("total").cast("decimal(28, 0)")), F.sum("n")
        )
        entries = self.entries.copy()
        for cell, total, count in cell_totals.collect():
            entries.flat[cell] = int(total) // count
        return replace(self, entries=entries)


def train(
    vectors: DataFrame, config: QuantisationConfig = QuantisationConfig()
) -> Codebooks:
    """Train codebooks on every valid ``embedding``, seeded from the vectors with the smallest ``vec_id`` values.

    Null IDs sort last, and ties are broken by embedding. Duplicate rows count separately. With fewer vectors than
    entries, each codebook has one entry per vector, so empty input gives empty codebooks. Vectors are zero-padded to
    the maximum length, rounded up to a multiple of the number of subvectors. Components are clipped so that distances
    cannot overflow int64 (at about 700,000 for a 64-dimensional vector).
    """
    valid_vectors = _filter_finite_vectors(vectors)
    n_parts = config.parts
    max_length = valid_vectors.agg(F.max(size("embedding"))).first()[0] or 1
    empty_codebooks = Codebooks(
        np.zeros((n_parts, 0, math.ceil(max_length / n_parts)), np.int64), config.scale
    )
    seed_rows = valid_vectors.orderBy(asc_nulls_last("vec_id"), "embedding").limit(
        config.entries
    )
    seeds = pa.array(
        [vector for (vector,) in seed_rows.select(_embedding_as_doubles()).collect()],
        pa.list_(pa.float64()),
    )
    codebooks = replace(empty_codebooks, entries=empty_codebooks._points(seeds))
    for _ in range(config.rounds):
        codebooks = codebooks.refined(vectors)
    return codebooks
