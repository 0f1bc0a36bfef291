"""Queries that run each corpus operator on a full table in a data directory and summarize the result as flat columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
    when,
)

from playlake.llm.byte_bpe import ByteVocabulary, encode_and_decode
from playlake.llm.decontamination import with_benchmark_leaks
from playlake.llm.inputs import (
    BYTE_BPE_RANKS_FILE,
    SENTENCEPIECE_MODEL_FILE,
    read_table,
    resolve_vocabulary_path,
)
from playlake.llm.language import fit_language_model, with_language
from playlake.llm.license_templates import LICENSE_CATEGORIES
from playlake.llm.licenses import with_licenses
from playlake.llm.neighbours import quantize_vectors, find_top_k_neighbours
from playlake.llm.pii import fit_span_model, with_pii_spans
from playlake.llm.pii_patterns import BASE_PII_KINDS
from playlake.llm.sharding import assign_shards
from playlake.llm.simhash import near_duplicate_groups
from playlake.llm.suffix_index import deduplicate_substrings
from playlake.llm.token_counts import with_token_counts

FOLDS, HELD_OUT_FOLD = 4, 2
QUERY_SAMPLE_INTERVAL = 100
CONTEXT_TOKENS = 4096
NUM_SHARDS = 40

# Storage overhead per record, in addition to its text.
RECORD_BYTES = 16


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, their strictest category, and the license statements as JSON."""
    names = col("licenses")["license"]
    terms = col("licenses")["terms"]
    strictest = coalesce(
        *(
            when(array_contains(terms, category), category)
            for category in reversed(LICENSE_CATEGORIES)
        )
    )
    return with_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("licenses").cast("bigint").alias("n_statements"),
        array_join(sort_array(array_distinct(names)), ",").alias("licenses"),
        strictest.alias("strictest_terms"),
        to_json("licenses").alias("statements"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain exact or near-exact copies of benchmark items, and list the matched items."""
    leaks_df = with_benchmark_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return leaks_df.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("bigint").alias("n_items"),
        _join_with_commas(col("leaks")["item_id"]).alias("items"),
        array_min(col("leaks")["edits"]).alias("fewest_edits"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier passages of 100 bytes or more, and hash the remaining text."""
    return deduplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The quarter of documents marked `held_out` is excluded from training."""
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(HELD_OUT_FOLD)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten neighbours by integer inner product for every hundredth embedding."""
    vectors = quantize_vectors(read_table(spark, data_dir, "embeddings"))
    return find_top_k_neighbours(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and SentencePiece token counts, and whether it exceeds the context window."""
    counts_df = with_token_counts(
        read_table(spark, data_dir, "documents"),
        resolve_vocabulary_path(SENTENCEPIECE_MODEL_FILE),
    )
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return counts_df.select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        "n_tokens",
        over_limit.alias("over_limit"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and position after a deterministic shuffle into 40 shards of equal row count."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (_text_byte_length() + RECORD_BYTES).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    sharded_df = assign_shards(
        records, NUM_SHARDS, order=("doc_id", "text_crc32", "size")
    )
    return sharded_df.withColumn("grown_shard", lit(None).cast("int"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, plus per-kind counts and a hash of the fixed-pattern matches."""
    docs = read_table(spark, data_dir, "documents")
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return _join_with_commas(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            )
        )

    return with_pii_spans(docs, fit_span_model(docs)).select(
        "doc_id",
        *map(count_spans, BASE_PII_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with hashes of the token ids and the decoded text."""
    vocabulary = ByteVocabulary.read(resolve_vocabulary_path(BYTE_BPE_RANKS_FILE))
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(_join_with_commas(col("token_ids")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _text_byte_length() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("bigint")


def _join_with_commas(values: Column) -> Column:
    return array_join(values.cast("array<string>"), ",")
