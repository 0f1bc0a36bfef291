"""Helpers for reading corpus tables and locating tokenizer vocabulary files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the Parquet file or directory `<table_name>.parquet` in `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def resolve_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to `filename` in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.

    The file is only read by the process that submits the job.
    """
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
