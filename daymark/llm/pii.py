"""Information-theoretic sanitisation of personal data (based on Sánchez and Batet, "C-sanitized", 2016).

Masking an address is not enough if a name that always co-occurs with it remains. The *entities* to protect are the
direct identifiers. A *term* is a case-insensitive run of letters and digits. Its disclosure score for an entity is
their pointwise mutual information divided by the entity's information content::

    disclosure = log(p(entity, term) / (p(entity) p(term))) / -log p(entity)

The score is 1 for a term that only occurs in documents mentioning the entity, at any distance, and 0 for a term that
is independent of it. Duplicates add no evidence: near-duplicate documents form a *family* and count as one
observation (a *sighting*).

Each entity is scored against every term in its documents, using a single estimator smoothed towards independence. A
pair with few observations may co-occur by chance, so its term is masked only in documents that mention the entity.

Two optimisations reduce the work without changing any score. Entities mentioned in exactly the same texts, such as
those in a contact list, form an entity group (a *circle*) and are scored once. Also, a term's frequency in texts with
entities is a lower bound on its corpus frequency. That bound prunes most terms as too common to reveal an entity, and
only the rest are counted across the corpus.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, filterfalse
from typing import NamedTuple

import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    broadcast,
    col,
    collect_list,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    map_from_entries,
    size,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from daymark.functions.columns import null_to_false, unique_column_name
from daymark.llm.identifiers import Span, normalize_identifier, find_identifiers
from daymark.llm.rows import apply_row_udf, text_or_empty, with_struct_fields
from daymark.llm.sieve import BloomFilter
from daymark.operators.joins import BROADCAST_ROWS, lookup_join
from daymark.session import run_in_parallel, materialize

# Span kind assigned to revealing terms.
TERM_KIND = "term"

_TERM_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+")

# Number of MinHash values that must match for texts to belong to the same near-duplicate family.
_FAMILY_HASHES = 4

_PROFILE_SCHEMA = "struct<family: bigint, entities: array<binary>, terms: string>"
_SANITISED_SCHEMA = "struct<spans: array<struct<kind: string, start: bigint, end: bigint>>, sanitised: string>"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings that determine when a term reveals an entity and how it is redacted."""

    # Minimum disclosure scores for replacing a term with a class placeholder and for removing it entirely.
    generalise_from: float = 0.9
    remove_from: float = 0.99
    # Minimum co-occurrence count for a pair to be established. Its term is then masked in every text.
    established_from: int = 3
    # Smoothing pseudocount added to every term, treated as observations independent of the entity.
    prior_sightings: float = 0.5


def _blank_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace the spans with spaces so that parts of an identifier are not extracted as terms."""
    parts, cursor = [], 0
    for _kind, start, end in spans:
        parts += text[cursor:start], " " * (end - max(start, cursor))
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _extract_terms(text: str) -> str:
    """Return the text's distinct terms as a space-separated string."""
    words = dict.fromkeys(text.casefold().split())
    # Fast path: most words are purely alphabetic and already valid terms. Only the rest need the regex.
    terms = chain(
        filter(str.isalpha, words),
        _TERM_PATTERN.findall(" ".join(filterfalse(str.isalpha, words))),
    )
    return " ".join(dict.fromkeys(terms))


def family_of(text: str) -> int:
    """Return a bottom-k MinHash fingerprint of the text's word trigrams, used to group near-duplicate texts."""
    words = text.encode().lower().split()
    trigrams = zip(words, words[1:], words[2:]) if len(words) >= 3 else [words]
    min_hashes = heapq.nsmallest(
        _FAMILY_HASHES, set(map(xxhash.xxh64_intdigest, map(b" ".join, trigrams)))
    )
    return xxhash.xxh64_intdigest(repr(min_hashes)) >> 1


def _profile_text(text: str) -> tuple[int, list[bytes], str]:
    """Return the text's near-duplicate family, entity digests and terms."""
    identifiers = find_identifiers(text)
    entities = sorted(
        {
            xxhash.xxh128_digest(normalize_identifier(text, span).encode())
            for span in identifiers
        }
    )
    return family_of(text), entities, _extract_terms(_blank_spans(text, identifiers))


def _term_placeholder(term: str) -> str:
    return (
        "[NUMBER]" if term.isnumeric() else "[NAME]" if term[0].isupper() else "[TERM]"
    )


def _sanitise_text(
    text: str, revealing: list[tuple[str, bool]] | None
) -> tuple[list[Span], str]:
    """Mask or remove identifiers and ``revealing`` terms, returning their spans and the sanitised text."""
    identifiers = find_identifiers(text)
    masks = {span: f"[{span.kind.upper()}]" for span in identifiers}
    if removal_flags := dict(revealing or ()):
        for match in _TERM_PATTERN.finditer(_blank_spans(text, identifiers)):
            if (term := match[0].casefold()) in removal_flags:
                masks[Span(TERM_KIND, *match.span())] = (
                    "" if removal_flags[term] else _term_placeholder(match[0])
                )
    spans = sorted(masks, key=lambda span: span.start)
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], masks[span]
        cursor = max(cursor, span.end)
    return spans, "".join(parts) + text[cursor:]


def _text_key() -> Column:
    return xxhash64(text_or_empty())


def _profile_documents(docs: DataFrame) -> DataFrame:
    """Compute and materialize the ``text_key``, ``family``, ``entities`` and ``terms`` of each row."""
    profiles = docs.select(
        _text_key().alias("text_key"),
        apply_row_udf(_profile_text, _PROFILE_SCHEMA, col("text")).alias("profile"),
    )
    return materialize(
        profiles.select("text_key", "profile.*"), "profiles", compression="zstd"
    )


def _explode_terms(profiles: DataFrame) -> DataFrame:
    return (
        profiles.filter("terms != ''")
        .withColumn("term", explode(split("terms", " ")))
        .drop("terms")
    )


def _joined(df: DataFrame, lookup_df: DataFrame, *join_keys: str) -> DataFrame:
    """Inner join using sort-merge at any input size, because Spark underestimates the size of exploded term tables."""
    return lookup_join(df, lookup_df.hint("merge"), join_keys, "inner")


def _disclosure_score(
    term_count_col: str, n_families: int, policy: DisclosurePolicy
) -> Column:
    """Score a pair from its ``sightings`` and ``entity_sightings``. The score decreases as the term count increases."""
    p_entity = col("entity_sightings") / n_families
    prior = policy.prior_sightings
    p_entity_given_term = (col("sightings") + prior * p_entity) / (
        col(term_count_col) + prior
    )
    return try_divide(log(p_entity_given_term / p_entity), -log(p_entity))


class _CooccurrenceData(NamedTuple):
    """Document profiles, each entity's group (``circle``), and one row per distinct text, entity group and term."""

    profiles: DataFrame
    n_families: int
    circles: DataFrame
    together: DataFrame


def _build_cooccurrence_data(docs: DataFrame) -> _CooccurrenceData:
    profiles = _profile_documents(docs)
    n_families, profiles_with_entities = run_in_parallel(
        profiles.select("family").distinct().count,
        lambda: materialize(
            profiles.filter(size("entities") > 0).distinct(),
            "naming-texts",
            compression="zstd",
        ),
    )
    mentions = profiles_with_entities.select(
        explode("entities").alias("entity"), "text_key", "family"
    )
    entity_groups = mentions.groupBy("entity").agg(
        bit_xor("text_key").alias("circle"),
        count_distinct("family").alias("entity_sightings"),
    )
    memberships = (
        _joined(mentions, entity_groups, "entity")
        .select("text_key", "circle", "entity_sightings")
        .distinct()
    )
    # Rebalance to avoid skew when exploding the terms of a text that belongs to many entity groups.
    group_texts = _joined(
        memberships, profiles_with_entities.drop("entities"), "text_key"
    ).hint("rebalance")
    return _CooccurrenceData(
        profiles,
        n_families,
        entity_groups,
        _explode_terms(materialize(group_texts, "circle-texts", compression="zstd")),
    )


def _count_term_families(profiles: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count the distinct families containing each ``term``, for at least the terms of pairs flagged ``may_reveal``.

    A Bloom filter keeps other terms out of the shuffle. The most frequent of those are first removed with a broadcast
    anti join, since they would produce many false-positive rows once the filter saturates.
    """
    term_hash = xxhash64("term").alias("key")
    is_candidate = bool_or("may_reveal").alias("is_wanted")
    frequency = F.max("least_sightings").alias("n")
    terms = materialize(
        pairs.groupBy(term_hash).agg(is_candidate, frequency), "paired-terms"
    )
    # At most BROADCAST_ROWS terms can each exceed 1 / BROADCAST_ROWS of the total, so they are safe to broadcast.
    threshold = greatest(terms.agg(F.sum("n")).scalar() / BROADCAST_ROWS, lit(1))
    stop_terms = broadcast(
        terms.filter(~col("is_wanted") & (col("n") > threshold)).select("key")
    )
    remaining_terms = (
        _explode_terms(profiles)
        .select("family", "term", term_hash)
        .join(stop_terms, "key", "left_anti")
    )
    candidates, _ = BloomFilter.of(terms.filter("is_wanted"), col("key")).split(
        remaining_terms, col("key")
    )
    return candidates.groupBy("term").agg(
        count_distinct("family").alias("term_sightings")
    )


def _estimate_disclosures(
    cooccurrence: _CooccurrenceData,
    policy: DisclosurePolicy,
    min_disclosure: float | None = None,
) -> DataFrame:
    """Compute ``disclosure`` and ``is_established`` for each entity group (``circle``) and co-occurring ``term``."""
    family_count = count_distinct("family")
    pair_counts = cooccurrence.together.groupBy(
        "circle", "entity_sightings", "term"
    ).agg(family_count.alias("sightings"))
    pairs_with_bounds = _joined(
        pair_counts,
        cooccurrence.together.groupBy("term").agg(
            family_count.alias("least_sightings")
        ),
        "term",
    )

    def meets_threshold(term_count_col: str) -> Column:
        disclosure = _disclosure_score(term_count_col, cooccurrence.n_families, policy)
        return (
            lit(True)
            if min_disclosure is None
            else null_to_false(disclosure >= min_disclosure)
        )

    pairs = materialize(
        pairs_with_bounds.withColumn("may_reveal", meets_threshold("least_sightings")),
        "pairs",
        compression="zstd",
    )
    candidate_pairs = _joined(
        pairs.filter("may_reveal"),
        _count_term_families(cooccurrence.profiles, pairs),
        "term",
    )
    return candidate_pairs.filter(meets_threshold("term_sightings")).select(
        "circle",
        "term",
        _disclosure_score("term_sightings", cooccurrence.n_families, policy).alias(
            "disclosure"
        ),
        (col("sightings") >= policy.established_from).alias("is_established"),
    )


def compute_pair_disclosures(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return the ``disclosure`` score for each ``entity`` digest and each ``term`` that co-occurs with it in a text.

    Each row also reports whether the pair ``is_established``. An entity mentioned in every document has zero
    information content, so its score is null.
    """
    cooccurrence = _build_cooccurrence_data(docs)
    scores = _joined(
        _estimate_disclosures(cooccurrence, policy), cooccurrence.circles, "circle"
    )
    return scores.select("entity", "term", "disclosure", "is_established")


def _max_established_disclosures(pairs: DataFrame) -> DataFrame:
    return (
        pairs.filter("is_established")
        .groupBy("term")
        .agg(F.max("disclosure").alias("disclosure"))
    )


def compute_term_disclosures(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return the corpus-wide ``disclosure`` score of each ``term``: the maximum over its established pairs."""
    return _max_established_disclosures(
        _estimate_disclosures(_build_cooccurrence_data(docs), policy)
    )


def _find_revealing_terms(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return the revealing ``terms`` for each ``text_key``, each flagged with whether to remove it entirely."""
    cooccurrence = _build_cooccurrence_data(docs)
    term_hash = xxhash64("term")
    revealing_pairs = materialize(
        _estimate_disclosures(cooccurrence, policy, policy.generalise_from),
        "revealing-terms",
    )
    bloom_filter = BloomFilter.of(revealing_pairs, term_hash)
    columns = ("text_key", "term", "disclosure")
    corpus_candidates, _ = bloom_filter.split(
        _explode_terms(cooccurrence.profiles.select("text_key", "terms")), term_hash
    )
    cooccurring_candidates, _ = bloom_filter.split(cooccurrence.together, term_hash)
    return (
        _joined(
            corpus_candidates, _max_established_disclosures(revealing_pairs), "term"
        )
        .select(*columns)
        .union(
            _joined(cooccurring_candidates, revealing_pairs, "circle", "term").select(
                *columns
            )
        )
        .groupBy("text_key", "term")
        .agg((F.max("disclosure") >= policy.remove_from).alias("is_removed"))
        .groupBy("text_key")
        .agg(collect_list(struct("term", "is_removed")).alias("terms"))
    )


def _with_sanitised(docs: DataFrame, policy: DisclosurePolicy, name: str) -> DataFrame:
    """Add the sanitisation result as column ``name``, shuffling only the texts that may contain revealing terms."""
    terms_by_text = materialize(_find_revealing_terms(docs, policy), "exposures")
    candidate_docs, unmatched_docs = BloomFilter.of(
        terms_by_text, col("text_key")
    ).split(docs, _text_key())
    terms_lookup = terms_by_text.select(struct("*").alias(name)).hint("merge")
    joined_docs = candidate_docs.join(
        terms_lookup, _text_key() == col(name).text_key, "left"
    )
    all_docs = joined_docs.union(unmatched_docs.withColumn(name, lit(None)))
    return all_docs.withColumn(
        name,
        apply_row_udf(
            _sanitise_text,
            _SANITISED_SCHEMA,
            col("text"),
            map_from_entries(col(name).terms),
        ),
    )


def find_personal_data(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add the ``spans`` of identifiers and revealing terms, sorted by start offset, and the ``sanitised`` text.

    Identifiers are always replaced with a placeholder for their kind; overlapping identifiers use the first one's
    placeholder. A revealing term is masked or removed in texts that mention its entity, and in all texts once the pair
    is established. Null text is treated as empty, long texts are not truncated, duplicate rows get identical results,
    and empty input produces empty output. Existing ``spans`` and ``sanitised`` columns are overwritten.
    """
    result_col = unique_column_name(docs, "_personal")
    return with_struct_fields(
        _with_sanitised(docs, policy, result_col), col(result_col)
    ).drop(result_col)


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return all rows with ``text`` sanitised as in ``find_personal_data``, except that null text stays null."""
    result_col = unique_column_name(docs, "_personal")
    text = when(isnotnull("text"), col(result_col).sanitised)
    return (
        _with_sanitised(docs, policy, result_col)
        .withColumn("text", text)
        .drop(result_col)
    )
