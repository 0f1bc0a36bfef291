"""Convert raw documents to token ids: language filtering, near-deduplication, decontamination, redaction, encoding.

Each stage takes a session, the previous stage's documents and the data directory. All but the last preserve their
input columns, and empty input produces empty output at every stage. See the operators in `playlake.llm` for how
null, empty and duplicate rows are handled.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from playlake import build_session
from playlake.llm.byte_bpe import ByteVocabulary, encode_and_decode
from playlake.llm.columns import sanitize_text
from playlake.llm.decontamination import drop_contaminated
from playlake.llm.inputs import BYTE_BPE_RANKS_FILE, read_table, resolve_vocabulary_path
from playlake.llm.language import drop_rejected, fit_language_model
from playlake.llm.pii import fit_span_model, redact
from playlake.llm.simhash import drop_near_duplicates
from playlake.llm.staging import run_stages


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match none of the languages learned from the labelled documents."""
    return drop_rejected(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table, verbatim or slightly edited."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if present. No documents are dropped."""
    redacted_df = redact(docs, fit_span_model(docs))
    return (
        redacted_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids`, `n_tokens` and `round_trip` (whether the ids decode to the text) per document."""
    encoded_df = encode_and_decode(
        docs, ByteVocabulary.read(resolve_vocabulary_path(BYTE_BPE_RANKS_FILE))
    )
    round_trip = col("decoded") == sanitize_text("text").cast("binary")
    n_tokens = size("token_ids").cast("bigint")
    return encoded_df.select(
        "doc_id",
        "token_ids",
        n_tokens.alias("n_tokens"),
        round_trip.alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each stage's output is kept as Parquet until the next is written."""
    stages = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return run_stages(read_table(spark, sf_dir, "documents"), stages)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
