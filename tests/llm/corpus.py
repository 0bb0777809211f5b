"""Synthetic texts and helpers for the corpus tests."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

FUNCTION_WORDS = "the of and to a in is that it for was on with as by".split()
_SYLLABLES = "ba de ki lo mu na pe ri so tu va ze an el in or".split()

# Null and blank values, unusual whitespace and Unicode characters, a literal special token, and two long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "ÀÉÎ ÕÜ İstanbul ΟΔΟΣ e\u0301 \u00a0 no\u00a0break \u2003em \x1c \x85 \x00",
    "日本語のテキスト 🙂🙂 𝒳 it's we'll  <|endoftext|>  \n\n end ",
    "x" * 70_001,
    "again and " * 8_000,
]

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "_result _verdict _personal _identity _place _digest _joined _key _key_hash key ids count content page owner "
    "fingerprint score spans term kept n_words n_tokens toxic start digest size"
).split()


def prose(seed: int, n_words: int = 120) -> str:
    """Generate synthetic prose with a realistic share of function words, deterministically for a given seed."""
    random = Random(seed)

    def random_word() -> str:
        if random.random() < 0.35:
            return random.choices(
                FUNCTION_WORDS, [1 / rank for rank in range(1, len(FUNCTION_WORDS) + 1)]
            )[0]
        return "".join(random.choices(_SYLLABLES, k=random.randint(2, 4)))

    words = [random_word() for _ in range(n_words)]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def documents(spark: SparkSession, rows, lang: str | None = "en") -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` pairs."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text, "lang": lang} for doc_id, text in rows],
        schema,
    )
    return spark.createDataFrame(table).repartition(2)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows for the edge-case texts, plus duplicate rows, an ID with two different texts, and null IDs."""
    duplicate_rows = [(50, prose(50))] * 3
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *duplicate_rows,
        (51, prose(51)),
        (51, prose(52)),
        (None, prose(53)),
        (None, None),
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
