"""A Merkle manifest of a dataset: a root hash covering every row, and an inclusion proof for each row.

Each source has a tree over its rows, and a top-level tree combines their roots (*subroots*). Trees are split into
aligned *blocks* a few levels high. A block is stored as one row, with each level as a single string of hex digests. A
parent is therefore the hash of a fixed-width substring, and a node's siblings are the substrings on either side of it
within its group. The block roots become the nodes of the next *tier* of blocks, until only one remains.

Each task processes only some of a source's blocks, and document text is never shuffled. Proofs are far larger than the
tree, so they are assembled lazily on read: the upper part once per block, and the rest after the last shuffle.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    posexplode,
    sequence,
    sha2,
    struct,
    substr,
    transform,
    when,
)

from daymark.functions.columns import (
    ColumnOrName,
    column,
    null_to_false,
    truncating_divide,
)
from daymark.llm.rows import null_safe_key
from daymark.operators.joins import lookup_join
from daymark.operators.ordering import with_global_index, with_group_index
from daymark.operators.tallies import sum_by_key
from daymark.session import materialize
from daymark.sources import filesystem

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST_HEX_LENGTH = 64
_PROOF_SCHEMA = "array<struct<left: string, right: string>>"
_RESULT_COLUMNS = ("doc_id", "leaf", "subroot", "root", "proof")
_TIER_FIELDS = ("source_tiers", "root_tiers")
_CONTENTS_FILE = "contents.json"


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree layout, with up to ``fan_out`` children per parent. ``block_levels`` does not affect any digest."""

    fan_out: int = 16
    block_levels: int = 2

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.block_levels < 1:
            raise ValueError(
                "A tree needs runs of at least two nodes, and blocks of at least one level."
            )

    @property
    def block_nodes(self) -> int:
        """The number of nodes on the lowest level of a full block."""
        return self.fan_out**self.block_levels


def leaf_digest(*fields: ColumnOrName) -> Column:
    """Return a row's SHA-256 digest, encoding each field as ``<byte length>:<text>``, or ``-`` if null."""
    texts = (column(field).cast("string") for field in fields)
    length_prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest's root only if neither was altered."""
    return aggregate(
        proof, leaf, lambda node, step: sha2(concat(step.left, node, step.right), 256)
    )


def concat_proof_digests(proof: Column) -> Column:
    """Concatenate a proof's digests into one string, from the lowest level up and from left to right."""
    return array_join(transform(proof, lambda step: concat(step.left, step.right)), "")


def _slice_digests(level: Column, start: Column, count: Column | int) -> Column:
    """Return consecutive digests from a level. The binary cast allows slicing by offset without a character scan."""
    return substr(
        level.cast("binary"),
        start * _DIGEST_HEX_LENGTH + 1,
        lit(count * _DIGEST_HEX_LENGTH),
    ).cast("string")


def _parent_digests(level: Column, fan_out: int) -> Column:
    group_starts = sequence(
        lit(0), (octet_length(level) / _DIGEST_HEX_LENGTH).cast("int") - 1, lit(fan_out)
    )
    return array_join(
        transform(
            group_starts, lambda start: sha2(_slice_digests(level, start, fan_out), 256)
        ),
        "",
    )


def _blocks(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Return one row per ``tree`` and ``block``, with its ``levels``, ``height``, root (``top``) and node ``labels``.

    A level has parents if it has multiple nodes across the whole tree, even if this block contains only one.
    """
    members = array_sort(
        collect_list(struct("position", "node", "label")),
        lambda a, b: (a.position - b.position).cast("int"),
    )
    blocks = (
        nodes.groupBy(
            "tree",
            "n_nodes",
            truncating_divide(col("position"), shape.block_nodes).alias("block"),
        )
        .agg(members.alias("members"))
        .withColumn("level_0", array_join("members.node", ""))
    )
    parent_conditions = [
        col("n_nodes") > shape.fan_out**index for index in range(shape.block_levels)
    ]
    *levels, block_root = (
        col(f"level_{index}") for index in range(shape.block_levels + 1)
    )
    for index, (level, has_parents) in enumerate(zip(levels, parent_conditions), 1):
        blocks = blocks.withColumn(
            f"level_{index}",
            when(has_parents, _parent_digests(level, shape.fan_out)).otherwise(level),
        )
    height = sum(has_parents.cast("int") for has_parents in parent_conditions)
    block_columns = {
        "levels": array(*levels),
        "height": height,
        "top": block_root,
        "labels": col("members.label"),
    }
    return blocks.withColumns(block_columns).select(
        "tree", "n_nodes", "block", *block_columns
    )


def _build_tiers(nodes: DataFrame, shape: TreeShape) -> list[DataFrame]:
    """Build the block tiers, lowest first, from nodes with a ``position`` among the ``n_nodes`` of their ``tree``.

    The last tier has one block per tree. Shorter trees propagate their root through zero-height blocks.
    """
    tiers = [materialize(_blocks(nodes, shape), "manifest-blocks")]
    last_block = tiers[0].agg(F.max("block")).first()[0]
    while last_block:
        block_roots = tiers[-1].select(
            "tree",
            col("block").alias("position"),
            (truncating_divide(col("n_nodes") - 1, shape.block_nodes) + 1).alias(
                "n_nodes"
            ),
            col("top").alias("node"),
            struct("tree", "block").alias("label"),
        )
        tiers.append(materialize(_blocks(block_roots, shape), "manifest-blocks"))
        last_block //= shape.block_nodes
    return tiers


def _sibling_digests(level: Column, position: Column, fan_out: int) -> Column:
    n_left = position % fan_out
    left = _slice_digests(level, position - n_left, n_left)
    right = _slice_digests(level, position + 1, fan_out - 1 - n_left)
    return struct(left.alias("left"), right.alias("right"))


def _propagate_proofs(blocks: DataFrame, shape: TreeShape) -> DataFrame:
    """Extend each block root's ``proof`` to every ``node`` on the block's lowest level, returned with its ``label``."""
    position, levels = col("place"), col("levels")
    steps = (
        _sibling_digests(
            levels[index],
            truncating_divide(position, shape.fan_out**index).cast("int"),
            shape.fan_out,
        )
        for index in range(shape.block_levels)
    )
    proof = concat(F.slice(array(*steps), 1, col("height")), "proof")
    return blocks.select("*", posexplode("labels").alias("place", "label")).select(
        "label",
        _slice_digests(levels[0], position, 1).alias("node"),
        "subroot",
        "root",
        proof.alias("proof"),
    )


@dataclass(frozen=True)
class Manifest:
    """The stored blocks of the per-source trees and of the tree over their subroots, each ordered lowest tier first."""

    source_tiers: Sequence[DataFrame]
    root_tiers: Sequence[DataFrame]
    fields: Sequence[str]
    shape: TreeShape

    def root(self) -> str | None:
        """Return the Merkle root of the dataset, or None if the dataset is empty."""
        return self.root_tiers[-1].agg(F.max("top")).first()[0]

    def subroots(self) -> DataFrame:
        """Return each ``source`` with its ``subroot``, the Merkle root of that source's rows."""
        source = when(col("tree") != "", substr("tree", lit(2)))
        return self.source_tiers[-1].select(
            source.alias("source"), col("top").alias("subroot")
        )

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id``, passthrough columns, ``leaf``, ``subroot``, ``root`` and ``proof``.

        A proof has one step per level up to the root, containing the ``left`` and ``right`` sibling digests.
        """
        *tiers, top_tier = *self.source_tiers, *self.root_tiers
        proof_columns = {
            "subroot": lit(None).cast("string"),
            "root": col("top"),
            "proof": array().cast(_PROOF_SCHEMA),
        }
        nodes = _propagate_proofs(top_tier.withColumns(proof_columns), self.shape)
        for tier in reversed(tiers):
            # Force a sort-merge join: both sides have one row per block, but Spark badly underestimates the upper tier.
            blocks = tier.join(
                nodes.select("label.*", *proof_columns).hint("merge"), ["tree", "block"]
            )
            if tier is self.source_tiers[-1]:
                blocks = blocks.withColumn("subroot", col("top"))
            nodes = _propagate_proofs(blocks, self.shape)
        return nodes.select("label.*", col("node").alias("leaf"), *proof_columns)

    def differences(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` and ``leaf`` whose counts in the manifest (``listed``) and docs (``found``) differ."""
        manifest_entries = self.source_tiers[0].select(
            "levels", posexplode("labels.doc_id").alias("place", "doc_id")
        )
        return sum_by_key(
            ["doc_id", "leaf"],
            (
                manifest_entries.withColumn(
                    "leaf", _slice_digests(col("levels")[0], col("place"), 1)
                ),
                {"listed": True},
            ),
            (
                docs.select("doc_id", leaf_digest(*self.fields).alias("leaf")),
                {"found": True},
            ),
        ).filter("listed != found")

    def verify(self, docs: DataFrame, root: str | None) -> DataFrame:
        """Verify any subset of the dataset, returning each row's ``doc_id``, ``leaf`` and ``verified`` flag.

        A row is verified if its leaf and proof reproduce ``root``. Only that digest needs to be trusted, not the stored
        blocks. Duplicate rows get the same result, empty input produces empty output, and every row fails if ``root``
        is None. Proofs are checked in the task that assembles them, so only leaves are shuffled.
        """
        matches_root = fold(col("leaf"), col("proof")) == lit(root)
        proof_results = (
            self.proofs().groupBy("leaf").agg(bool_or(matches_root).alias("verified"))
        )
        leaves = docs.select("doc_id", leaf_digest(*self.fields).alias("leaf"))
        joined = lookup_join(leaves, proof_results.hint("merge"), ["leaf"])
        return joined.select(
            "doc_id", "leaf", null_to_false(col("verified")).alias("verified")
        )

    def save(self, path: str) -> None:
        """Write the manifest to a new folder. The metadata is written last, so a partial write cannot be loaded."""
        for name in _TIER_FIELDS:
            for index, tier in enumerate(getattr(self, name)):
                tier.write.parquet(f"{path}/{name}/{index}")
        metadata = {name: len(getattr(self, name)) for name in _TIER_FIELDS}
        metadata |= {"fields": list(self.fields), "shape": asdict(self.shape)}
        filesystem.write_json(
            self.root_tiers[0].sparkSession, f"{path}/{_CONTENTS_FILE}", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved manifest from ``path``."""
        metadata = filesystem.read_json(spark, f"{path}/{_CONTENTS_FILE}")
        tiers = (
            [
                spark.read.parquet(f"{path}/{name}/{index}")
                for index in range(metadata[name])
            ]
            for name in _TIER_FIELDS
        )
        return cls(*tiers, metadata["fields"], TreeShape(**metadata["shape"]))


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    carried: Sequence[str] = (),
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Hash each row's ``fields`` into a leaf, without truncation, and build the Merkle trees over the leaves.

    A source's leaves are sorted by ``doc_id`` (nulls first), then by digest; each duplicate row gets its own leaf.
    Subroots are sorted bytewise by ``source`` (nulls first). Null and empty text produce different leaves. A single
    leaf is its own subroot, and a single subroot is the root. Empty input produces no root and no proofs.

    The ``carried`` columns are passed through to the proofs, unless a result column has the same name. Other
    columns are ignored.
    """
    label = struct(
        "doc_id", *(name for name in carried if name.lower() not in _RESULT_COLUMNS)
    )
    hashed = docs.select(
        null_safe_key("source").alias("tree"),
        leaf_digest(*fields).alias("node"),
        label.alias("label"),
    )
    leaves = materialize(hashed, "manifest-leaves")
    source_tiers = _build_tiers(
        with_group_index(
            leaves, ["tree"], ["label.doc_id", "node"], "position", "n_nodes"
        ),
        shape,
    )

    subroots = source_tiers[-1].select(
        "tree", col("top").alias("node"), struct("tree", "block").alias("label")
    )
    root_tree_columns = {
        "tree": lit(""),
        "n_nodes": lit(subroots.count()).cast("bigint"),
    }
    root_tiers = _build_tiers(
        with_global_index(subroots, ["tree"], "position").withColumns(
            root_tree_columns
        ),
        shape,
    )
    return Manifest(source_tiers, root_tiers, fields, shape)
