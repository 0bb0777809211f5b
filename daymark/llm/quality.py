"""Quality filters based on word counts, repetition, and a text's distance from its language's reference distribution.

A document's character-class and common-word histograms are compared with those of its language by
Jensen-Shannon distance, which ranges from 0 for identical histograms to 1 for disjoint ones. All-caps text, symbol
noise, tables and keyword lists are all outliers. Only DataFrame operations are used, and no text is shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    flatten,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    lower,
    octet_length,
    percentile,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from daymark.functions.columns import (
    pushdown_barrier,
    let,
    alias_columns,
    null_to_zero,
    unique_column_name,
)
from daymark.llm.rows import text_or_empty, with_struct_fields
from daymark.operators.joins import broadcast_if_small
from daymark.operators.ordering import top_n_per_group
from daymark.session import materialize

# In Java regexes, whitespace is only the space character and U+0009 to U+000D.
_WORD_PATTERN = r"\S+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"

# Character histogram bins: lowercase and caseless letters; whitespace; the rarer classes
# (prose punctuation, uppercase letters and digits); and everything else.
_LOWERCASE_PATTERN = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_RARE_CLASS_PATTERNS = (
    r"""[.,;:'"()\-\p{Pi}\p{Pf}。、，]""",
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
)
_N_CHAR_CLASSES = len(_RARE_CLASS_PATTERNS) + 3

# An explicit Latin-1 character class is matched with one table lookup, many times faster than Unicode classes.
_SPACE_OR_LOWER_LATIN_PATTERN = (
    f"[ {''.join(filter(str.islower, map(chr, range(256))))}]+"
)

# A language's most common words are short function words, so only short runs of letters are candidates.
# Each match resumes from the previous one and skips words of six or more letters, instead of retrying at every position.
_SHORT_WORD_PATTERN = r"\G\P{L}*(?:\p{L}{6,}\P{L}*)*+(\p{L}+)"

# References are medians over this many folds of the corpus. Duplicates hash to the same fold and bias only that one.
_FOLDS = 5

# Number of low bits of a trigram's sort key that hold its position. The high bits hold its hash.
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeated_percent: int = 50
    # The squared distance-to-limit ratios are summed, so one distance may reach its limit only if the other is zero.
    max_class_distance: float = 0.16
    max_word_distance: float = 0.36
    # This many characters may be of any class, so that an address or a number does not get a short text rejected.
    stray_chars: int = 48
    # Minimum sample sizes: a histogram is compared only if the text has this many characters or words.
    min_chars_to_compare: int = 200
    min_words_to_compare: int = 50
    # Minimum word count for a language's common words to be reliable. Also the weight of the corpus-wide prior used
    # to smooth its character histogram, so the prior dominates for rare or unknown languages.
    min_reference_words: int = 2_000


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _normalize_counts(counts: Column) -> Column:
    return let(
        counts,
        lambda arr: let(
            _array_sum(arr),
            lambda total: transform(arr, lambda n: try_divide(n, total)),
        ),
    )


def _append_remainder(counts: Column, total: Column) -> Column:
    return let(
        counts,
        lambda arr: concat(arr, array(greatest(total - _array_sum(arr), lit(0.0)))),
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the distance between two histograms with the same bins, normalized or not; null if either is all zero."""

    def divergence(p: Column, q: Column) -> Column:
        terms = (
            when(prob == 0, 0.0).otherwise(prob * log2(2 * prob / (p + q)))
            for prob in (p, q)
        )
        return sum(terms) / 2

    return sqrt(
        F.abs(
            _array_sum(
                zip_with(_normalize_counts(left), _normalize_counts(right), divergence)
            )
        )
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _extract_short_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_SHORT_WORD_PATTERN), 1)


def _strip_spaces_and_lowercase(text: Column) -> Column:
    """Remove spaces and lowercase letters. This removes most of a prose text, so the rest is cheap to count."""
    return regexp_replace(
        regexp_replace(text, _SPACE_OR_LOWER_LATIN_PATTERN, ""), _LOWERCASE_PATTERN, ""
    )


def _char_class_counts(text: Column, residue: Column) -> Column:
    """Return the character-class histogram. ``residue`` is the text without spaces and lowercase letters."""

    def build_histogram(n_spaces: Column) -> Column:
        n_lowercase = length(text) - length(residue) - n_spaces
        n_whitespace = n_spaces + regexp_count(residue, lit(r"[\s\p{Z}]"))
        counts = array(
            n_lowercase,
            n_whitespace,
            *(regexp_count(residue, lit(pattern)) for pattern in _RARE_CLASS_PATTERNS),
        )
        return _append_remainder(counts, length(text))

    return let(
        octet_length(text) - octet_length(replace(text, lit(" "))), build_histogram
    )


def _common_word_counts(text: Column, n_words: Column, common_words: Column) -> Column:
    """Return the count of each common word, followed by the count of all other words."""
    counts = let(
        _extract_short_words(text),
        lambda words: transform(
            common_words, lambda word: size(words) - size(array_remove(words, word))
        ),
    )
    return _append_remainder(counts, n_words)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return let(lines, lambda arr: size(arr) - size(array_distinct(arr)))


def _find_duplicates(
    values: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Sort the values and return those that satisfy ``is_match`` with an adjacent one. Some may be returned twice."""

    def match_adjacent(sorted_values: Column) -> Column:
        indices = F.filter(
            sequence(lit(1), size(sorted_values) - 1),
            lambda i: is_match(sorted_values[i - 1], sorted_values[i]),
        )
        duplicates = flatten(
            transform(indices, lambda i: array(sorted_values[i - 1], sorted_values[i]))
        )
        return when(size(sorted_values) > 1, duplicates).otherwise(array())

    return let(sort_array(values), match_adjacent)


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Integers sort much faster than strings, so words are compared only for trigrams with duplicate hashes.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def decode_key(key: Column) -> Column:
        pos = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(pos)).alias("phrase"), pos.alias("at")
        )

    positions = sequence(lit(0), size(words) - 3)
    keys = transform(
        positions,
        lambda pos: shiftleft(xxhash64(*get_trigram(pos)), _POSITION_BITS).bitwiseOR(
            pos
        ),
    )
    candidates = array_distinct(
        _find_duplicates(
            keys, lambda a, b: shiftrightunsigned(a.bitwiseXOR(b), _POSITION_BITS) == 0
        )
    )
    repeats = _find_duplicates(
        transform(candidates, decode_key), lambda a, b: a.phrase == b.phrase
    )
    covered = flatten(
        transform(array_distinct(repeats.at), lambda pos: array(pos, pos + 1, pos + 2))
    )
    return when(size(words) > 3, size(array_distinct(covered))).otherwise(0)


def _text_counts(text: Column, residue: Column) -> Column:
    def compute_counts(words: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(residue, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_trigram_words(words),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )

    return let(_extract_words(text), compute_counts)


def _corpus_counts(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compute three tables of counts ``n`` per ``lang`` and ``fold`` in a single pass.

    They hold document counts by character class and share, total word counts, and short-word frequencies.
    """
    text, kind = text_or_empty(), col("kind")
    class_counts = let(
        _strip_spaces_and_lowercase(text), partial(_char_class_counts, text)
    )
    shares = transform(
        _normalize_counts(class_counts), lambda share: F.round(share, 3).cast("string")
    )
    features = {
        "lang": text_or_empty("lang"),
        "fold": pmod(xxhash64(text), lit(_FOLDS)),
        "n_words": regexp_count(text, lit(_WORD_PATTERN)),
        "values": concat(shares, lit([""]), _extract_short_words(text)),
    }
    counts = materialize(
        docs.select(*alias_columns(features))
        .select(
            "lang",
            "fold",
            "n_words",
            posexplode_outer("values").alias("place", "value"),
        )
        .groupBy(
            "lang",
            "fold",
            least("place", lit(_N_CHAR_CLASSES + 1)).alias("kind"),
            "value",
        )
        .agg(
            F.sum(
                when(col("place") == _N_CHAR_CLASSES, col("n_words")).otherwise(1)
            ).alias("n")
        ),
        "corpus-counts",
    ).filter("n > 0")
    return (
        counts.filter(kind < _N_CHAR_CLASSES),
        counts.filter(kind == _N_CHAR_CLASSES),
        counts.filter(kind > _N_CHAR_CLASSES),
    )


def build_reference_histograms(docs: DataFrame, n_common_words: int = 24) -> DataFrame:
    """Build reference histograms for each ``lang`` from all its documents. Documents with no language form one group.

    Each row holds the language's ``n_words``, ``class_shares``, ``common_words`` and their ``word_rates``.
    Shares and rates are medians, which makes them robust to low-quality text and heavy duplication.
    """
    share_counts, fold_totals, word_counts = _corpus_counts(docs)
    lang_totals = fold_totals.groupBy("lang").agg(
        count("*").alias("n_folds"), F.sum("n").alias("n_words")
    )
    class_shares = (
        share_counts.groupBy("lang", "kind", "fold")
        .agg(percentile(col("value").cast("double"), 0.5, col("n")).alias("share"))
        .groupBy("lang", "kind")
        .agg(F.median("share").alias("share"))
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("kind", "share")))["share"].alias(
                "class_shares"
            )
        )
    )
    # A fold without the word has no row for it. Its implicit zero rate would sort last in descending order.
    median = coalesce(get("rates", floor(col("n_folds") / 2).cast("int")), lit(0.0))
    rates = (
        word_counts.join(
            fold_totals.select("lang", "fold", col("n").alias("fold_words")),
            ["lang", "fold"],
        )
        .groupBy("lang", col("value").alias("word"))
        .agg(
            sort_array(collect_list(col("n") / col("fold_words")), asc=False).alias(
                "rates"
            )
        )
        .join(lang_totals, "lang")
        .withColumn("rate", median)
    )
    by_rank = sort_array(collect_list(struct("rank", "word", "rate")))
    common_words = (
        top_n_per_group(rates, ["lang"], [desc("rate"), "word"], n_common_words, "rank")
        .groupBy("lang")
        .agg(by_rank["word"].alias("common_words"), by_rank["rate"].alias("word_rates"))
    )
    return materialize(
        lang_totals.drop("n_folds")
        .join(class_shares, "lang")
        .join(common_words, "lang", "left"),
        "references",
    )


def _pooled_shares(references: DataFrame) -> tuple[Column, int]:
    """Return the character histogram pooled across languages, and the number of values in the references."""
    pooled = array(
        *(
            F.sum(col("class_shares")[i] * col("n_words"))
            for i in range(_N_CHAR_CLASSES)
        )
    )
    values_per_row = null_to_zero(array_size("common_words")) + _N_CHAR_CLASSES
    totals = references.agg(pooled.alias("pooled"), F.sum(values_per_row).alias("n"))
    shares, n_values = totals.select(
        _normalize_counts(col("pooled")), null_to_zero("n")
    ).first()
    return lit(shares).cast("array<double>"), n_values


def _smoothed_class_histogram(
    reference: Column, pooled: Column, rules: QualityRules
) -> Column:
    lang_weights = (
        null_to_zero(reference.class_shares[i] * reference.n_words)
        for i in range(_N_CHAR_CLASSES)
    )
    return array(
        *(
            weight + pooled[i] * rules.min_reference_words
            for i, weight in enumerate(lang_weights)
        )
    )


def _reference_distances(
    text: Column,
    residue: Column,
    n_words: Column,
    reference: Column,
    pooled: Column,
    rules: QualityRules,
) -> Column:
    is_reliable = reference.n_words >= rules.min_reference_words
    word_counts = _common_word_counts(text, n_words, reference.common_words)
    word_distance = jensen_shannon_distance(
        word_counts, _append_remainder(reference.word_rates, lit(1))
    )
    class_distance = jensen_shannon_distance(
        _char_class_counts(text, residue),
        _smoothed_class_histogram(reference, pooled, rules),
    )
    return struct(
        when(length(text) >= rules.min_chars_to_compare, class_distance).alias(
            "of_classes"
        ),
        when(
            is_reliable
            & (reference.lang != "")
            & (n_words >= rules.min_words_to_compare),
            word_distance,
        ).alias("of_words"),
    )


def _verdict(
    counts: Column, distances: Column, n_common_words: Column, rules: QualityRules
) -> Column:
    n_words = counts.n_words
    base_failed = (n_words < rules.min_words) | (
        100 * counts.n_repeat_words > rules.max_repeated_percent * n_words
    )
    # Short texts get a tolerance on the squared distance. A fraction s of atypical characters adds about s / 2 to it.
    # Sampling noise adds about k / (8 n ln 2) for n words over k + 1 bins, and twice that is allowed.
    char_tolerance = try_divide(lit(rules.stray_chars), 2 * counts.word_chars)
    sampling_tolerance = try_divide(n_common_words, 4 * math.log(2) * n_words)
    class_ratio = distances.of_classes**2 / (
        rules.max_class_distance**2 + char_tolerance
    )
    word_ratio = distances.of_words**2 / (
        rules.max_word_distance**2 + sampling_tolerance
    )
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return struct(
        *(counts[name].alias(name) for name in names),
        base_failed.alias("base_failed"),
        (
            ~base_failed & (null_to_zero(class_ratio) + null_to_zero(word_ratio) <= 1)
        ).alias("kept"),
        distances.of_classes.alias("class_distance"),
        distances.of_words.alias("word_distance"),
    )


def _with_verdict(
    docs: DataFrame, references: DataFrame | None, rules: QualityRules, output_col: str
) -> DataFrame:
    references = build_reference_histograms(docs) if references is None else references
    pooled, n_values = _pooled_shares(references)
    reference_lookup = broadcast_if_small(
        references.select(struct("*").alias(output_col)), n_values
    )
    text = text_or_empty()
    reference = col(output_col)

    def evaluate_rules(residue: Column, counts: Column) -> Column:
        distances = _reference_distances(
            text, residue, counts.n_words, reference, pooled, rules
        )
        return let(
            distances,
            lambda dists: _verdict(counts, dists, size(reference.common_words), rules),
        )

    verdict = let(
        _strip_spaces_and_lowercase(text),
        lambda residue: let(
            _text_counts(text, residue), partial(evaluate_rules, residue)
        ),
    )
    return docs.join(
        reference_lookup, text_or_empty("lang") == reference.lang, "left"
    ).withColumn(output_col, pushdown_barrier(verdict))


def assess_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Evaluate each ``text`` against the reference for its ``lang``. References are built from ``docs`` by default.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``; ``base_failed``, for
    too few words or too much repetition; the pass flag ``kept``; and ``class_distance`` and ``word_distance``.

    A distance is null and ignored when the text is too short to compare. If the language is rare, unknown or
    missing, characters are compared with the corpus-wide histogram and the word comparison is skipped.
    Null and empty texts have no words and fail. Long texts are not truncated, duplicate rows get the same result,
    and empty input gives empty output. Existing columns with the same names are overwritten.
    """
    verdict_col = unique_column_name(docs, "_verdict")
    return with_struct_fields(
        _with_verdict(docs, references, rules, verdict_col), col(verdict_col)
    ).drop(verdict_col)


def drop_rejected(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with the input columns unchanged."""
    verdict_col = unique_column_name(docs, "_verdict")
    return (
        _with_verdict(docs, references, rules, verdict_col)
        .filter(col(verdict_col).kept)
        .drop(verdict_col)
    )
