"""Reports that run each operator on the tables in a source folder, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    try_sum,
    when,
)

from daymark.llm import (
    bpe,
    chat,
    exact_dedup,
    html_extraction,
    manifest,
    mixing,
    packing,
    pii,
    quality,
    simhash,
    toxicity,
    vector_codes,
)
from daymark.llm.identifiers import IDENTIFIER_KINDS
from daymark.llm.rows import null_safe_key
from daymark.llm.tables import read_corpus
from daymark.llm.token_counts import count_tokens
from daymark.llm.tokenizer import Tokenizer
from daymark.operators.joins import lookup_join
from daymark.session import materialize, new_temporary_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    groups = simhash.find_near_duplicates(read_corpus(spark, source, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def pack_with_checksums(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack the documents and return each chunk with its token ids and their CRC-32 checksum."""
    tokenizer = Tokenizer.from_file(
        docs.sparkSession, PACKING_TOKENIZER, tokenizer_folder
    )
    chunks = packing.pack_documents(docs, tokenizer, END_OF_DOCUMENT_ID).withColumn(
        "ids_crc32", crc32("ids")
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Map each document's token ranges to their positions in the training sequences."""
    return pack_with_checksums(
        read_corpus(spark, source, "documents"), tokenizer_folder
    ).drop("ids")


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    tokenizer = Tokenizer.from_file(spark, BYTE_TOKENIZER, tokenizer_folder)
    docs = read_corpus(spark, source, "documents").select("doc_id", "text")
    return bpe.encode(docs, tokenizer, round_trip=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    docs = read_corpus(spark, source, "documents")
    model = toxicity.train(
        docs, read_corpus(spark, source, "labels").filter(~_is_held_out())
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's direct identifier counts, and the spans of identifiers and of terms that reveal them."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.find_personal_data(read_corpus(spark, source, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_counts(
    spark: SparkSession,
    source: str,
    cache: str | None = None,
    limit: int = 512,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts. Pass a ``cache`` folder to reuse counts across runs."""
    tokenizer = Tokenizer.from_file(spark, BYTE_TOKENIZER, tokenizer_folder)
    docs = read_corpus(spark, source, "documents")
    counts = count_tokens(
        docs, tokenizer, cache or new_temporary_folder(spark, "token-counts")
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics and whether it is suitable for training."""
    return quality.assess_quality(
        read_corpus(spark, source, "documents").select("doc_id", "text", "lang")
    ).drop("text", "lang")


def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return exact_dedup.build_index(
        read_corpus(spark, source, "documents").select("doc_id", "text")
    ).verdicts()


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = html_extraction.extract_main_text(read_corpus(spark, source, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def formatted_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Format the logged conversations as ChatML, dropping duplicates and partial snapshots of longer conversations."""
    return chat.format_conversations(read_corpus(spark, source, "conversations"))


def compressed_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Return each valid embedding's code and quantization error, its label's total error, and a codebook digest."""
    vectors = read_corpus(spark, source, "embeddings")
    codebooks = vector_codes.train(vectors)
    encoded = codebooks.encode(vectors).select(
        "vec_id", "code", "error", null_safe_key("label").alias("label")
    )
    codes = materialize(encoded, "vector-codes")
    label_errors = codes.groupBy("label").agg(try_sum("error").alias("label_error"))
    digest = lit(codebooks.sha256()).alias("codebooks_sha256")
    return lookup_join(codes, label_errors, ["label"]).select(
        "vec_id", lower(F.hex("code")).alias("code"), "error", "label_error", digest
    )


def source_mix(spark: SparkSession, source: str, seed: int = 0) -> DataFrame:
    """Return the number of words each document contributes to a source-weighted mix the same size as the corpus."""
    mix = mixing.plan_mix(
        read_corpus(spark, source, "documents"),
        mixing.MixConfig(SOURCE_WEIGHTS, seed=seed),
    )
    return mix.shares().select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def verify_received_documents(docs: DataFrame) -> DataFrame:
    """Return each document's manifest entry and whether its ``received_text`` verifies against the Merkle root."""
    received_leaf = manifest.leaf_digest(
        *(
            "received_text" if name == "text" else name
            for name in manifest.DOCUMENT_FIELDS
        )
    )
    is_modified = ~col("received_text").eqNullSafe(col("text"))
    return (
        manifest.build_manifest(
            docs.withColumn("other_leaf", when(is_modified, received_leaf)),
            carried=["other_leaf"],
        )
        .proofs()
        .withColumn(
            "proof_sha256", sha2(manifest.concat_proof_digests(col("proof")), 256)
        )
        .withColumn(
            "folded_root", manifest.fold(coalesce("other_leaf", "leaf"), col("proof"))
        )
        .withColumn("verified", col("folded_root") == col("root"))
        .select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            "proof_sha256",
            "folded_root",
            "verified",
        )
    )


def manifest_proofs(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's manifest entry and the Merkle root recomputed from its proof."""
    return verify_received_documents(
        read_corpus(spark, source, "documents").withColumn("received_text", col("text"))
    )
