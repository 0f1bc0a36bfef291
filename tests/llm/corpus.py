"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

ODD_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "12345 !!!",
    "same words again",
    "same words again",
    "  two  spaces   and\n\n\nlines \n",
    "it's we'll I'M don't",
    "<s> </s> <unk> <0x41> <|endoftext|> ▁marked▁▁up",
    "naïve Straße ǅ İstanbul é ﬁ   \u0085\x1c \x00 �",
    "日本語のテキストです。中文没有空格" * 20,
    "👩‍👩‍👧 𝔘𝔫𝔦 \U0010ffff ",
    "a" * 3000,
    " " * 1000 + "x",
    "ab" * 700 + "=" * 500,
    "a very long text, " * 20_000,
]


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text` columns. IDs are sequential from 0 by default."""
    return spark.createDataFrame(
        list(zip(ids or range(len(texts)), texts, strict=True)),
        "doc_id bigint, text string",
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns(
        {name: lit("clutter") for name in ("fields", "key", "odd.name", *names)}
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate `num_words` space-separated random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    """Read the rows of a sample table, sorted by its first column."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def read_sample_texts(data_dir: str) -> list[str]:
    return [row["text"] for row in read_sample_rows(data_dir)]
