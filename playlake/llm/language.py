"""Language identification using a nearest-centroid classifier with multiple centroids per language.

Each text is an L2-normalized TF-IDF vector of hashed character 1- to 3-grams. Spherical k-means fits a few centroids
per language to cover different scripts and styles, and the centroid with the highest cosine similarity determines the
prediction. A text is rejected if its similarity is far below the baseline for its language and length.

Document frequencies and baseline similarities use all labelled texts. Only the centroids are fitted on a sample.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_if,
    create_map,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from playlake.llm.columns import (
    apply_in_slices,
    get_unique_column_name,
    iter_slices,
    sanitize_text,
    with_struct_fields,
)
from playlake.llm.folding import NormalizedWindow, iter_normalized_windows
from playlake.llm.ragged import flatten_values, concat_ranges, segment_sums
from playlake.operators.dedupe import top_n_per_key

UNDETERMINED = "und"

# Limits the size of the model, which is sent to every task and takes 128 KiB per centroid.
MAX_CENTROIDS = 1024

_FEATURE_BITS = 15
_NUM_FEATURES = 2**_FEATURE_BITS
_NO_ROW_SENTINEL = 2**32 - 1
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 10
_SLICE_BYTES = 2**18
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


class _NgramCounts(NamedTuple):
    """Sorted `keys` (row index in the high bits, feature in the low bits), their `counts`, and the text `lengths`."""

    keys: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class Vectors:
    """Sparse vectors in CSR format: row `i` spans `offsets[i]` to `offsets[i + 1]` in `features` and `weights`."""

    features: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def tf_idf(self, idf: np.ndarray) -> "Vectors":
        """Convert counts to L2-normalized TF-IDF vectors with sublinear (logarithmic) term frequency."""
        weights = (1 + np.log(self.weights, dtype=np.float32)) * idf.take(self.features)
        norms = np.sqrt(segment_sums(weights * weights, self.offsets))
        return replace(self, weights=weights / np.repeat(norms, np.diff(self.offsets)))

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Return the dot products with each row of `dense`, in an array of shape (dense rows, sparse rows)."""
        return np.array(
            [
                segment_sums(row.take(self.features) * self.weights, self.offsets)
                for row in dense
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid classifier with L2-normalized `centroids` and their language `labels`.

    `usual` maps each language to its baseline: log2 text lengths and the mean cosine similarity at each length.
    """

    idf: np.ndarray
    centroids: np.ndarray
    labels: np.ndarray
    usual: dict[str, tuple[list[float], list[float]]] = field(default_factory=dict)

    def nearest(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's nearest centroid index (the lowest on ties), cosine similarity and log2 length."""
        counts, lengths = _count_ngrams(texts)
        similarities = counts.tf_idf(self.idf).dot(self.centroids)
        return (
            similarities.argmax(axis=0),
            similarities.max(axis=0).clip(0, 1).astype(np.float64),
            np.log2(lengths),
        )

    def predict(self, texts: pa.Array, tolerance: float) -> pa.Array:
        texts = texts.to_pylist()
        has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        thresholds = np.zeros(len(texts))
        if len(self.centroids):
            centroid_ids, similarities, log_lengths = self.nearest(texts)
            languages[has_letters], scores[has_letters] = (
                self.labels[centroid_ids[has_letters]],
                similarities[has_letters],
            )
            for language in self.usual.keys() & set(languages):
                language_mask = languages == language
                thresholds[language_mask] = tolerance * np.interp(
                    log_lengths[language_mask], *self.usual[language]
                )
        columns = [
            pa.array(languages, pa.string()),
            pa.array(scores),
            pa.array(~has_letters | (scores < thresholds)),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])


def fit_language_model(
    docs: DataFrame,
    centroids: int = 4,
    sample_size: int = 1000,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit up to `centroids` centroids per language, using at most `sample_size` distinct texts for each language.

    Rows with a null label or no letters are ignored; if no rows remain, the model has no languages.
    The sample is deduplicated and selected by text hash, so it does not depend on partitioning.
    Raises ValueError if the languages would need more than `MAX_CENTROIDS` centroids.
    """
    labelled_df = docs.select(
        col(label_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    labelled_df = labelled_df.where(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    sample_df = _sample_per_language(
        labelled_df, sample_size, MAX_CENTROIDS // centroids
    )
    idf = _compute_idf(labelled_df)

    def fit_centroids(table: pa.Table) -> pa.Table:
        table = table.sort_by("draw")
        features, offsets = flatten_values(table["features"].combine_chunks())
        counts, _ = flatten_values(table["counts"].combine_chunks())
        language_centroids = _spherical_k_means(
            Vectors(features, counts, offsets).tf_idf(idf), centroids
        )
        return pa.table(
            {"lang": table["lang"][:1], "centroids": [language_centroids.tobytes()]}
        )

    centroid_rows = sorted(
        sample_df.groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, centroids binary")
        .collect()
    )
    matrix = np.frombuffer(
        b"".join(row.centroids for row in centroid_rows), np.float32
    ).reshape(-1, _NUM_FEATURES)
    labels = [
        row.lang
        for row in centroid_rows
        for _ in range(len(row.centroids) // (4 * _NUM_FEATURES))
    ]
    model = LanguageModel(idf, matrix, np.array(labels, object))
    return _calibrate_model(model, labelled_df) if centroid_rows else model


def with_language(
    docs: DataFrame,
    model: LanguageModel,
    tolerance: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace `lang_pred`, `score` (cosine similarity) and `rejected`, based only on each row's full text.

    A text is rejected if its score is below `tolerance` times the baseline for its language and length, but is still
    assigned the nearest language. Texts that are null or have no letters get `und` and a score of 0, and are rejected.
    A model with no languages predicts `und` for every text and rejects only those that are null or have no letters.
    Ties are broken by language sort order. All rows, including duplicates, and all other columns are preserved.
    """
    return with_struct_fields(docs, _predict_language(model, tolerance, text_col))


def drop_rejected(
    docs: DataFrame,
    model: LanguageModel,
    tolerance: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of `docs`, unchanged, that `with_language` does not reject."""
    prediction_col = get_unique_column_name(docs, "prediction")
    return (
        docs.withColumn(prediction_col, _predict_language(model, tolerance, text_col))
        .where(~col(prediction_col)["rejected"])
        .drop(prediction_col)
    )


def _predict_language(model: LanguageModel, tolerance: float, text_col: str) -> Column:
    return apply_in_slices(
        partial(model.predict, tolerance=tolerance),
        _PREDICTION_SCHEMA,
        sanitize_text(text_col),
        limit=_SLICE_BYTES,
    )


def _count_ngrams(texts: list[str]) -> tuple[Vectors, np.ndarray]:
    """Return each text's hashed n-gram counts and length after normalizing it to letters and spaces."""
    windows = iter_normalized_windows(
        texts, lambda char: unicodedata.category(char)[0] in "LM", _MAX_NGRAM_LENGTH - 1
    )
    keys, counts, lengths = reduce(
        _merge_ngram_counts, map(_count_window_ngrams, windows)
    )
    features = (keys & (_NUM_FEATURES - 1)).astype(np.int64)
    return (
        Vectors(
            features, counts, np.searchsorted(keys, _build_row_keys(len(texts) + 1))
        ),
        lengths,
    )


def _build_row_keys(num_rows: int) -> np.ndarray:
    return np.arange(num_rows, dtype=np.uint32) << _FEATURE_BITS


def _count_window_ngrams(window: NormalizedWindow) -> _NgramCounts:
    """Count the n-grams in a window, excluding those that end in the overlap with the previous window."""
    codes, offsets, overlap_lengths = window
    row_keys = np.repeat(_build_row_keys(len(overlap_lengths)), np.diff(offsets))
    masked_row_keys = row_keys.copy()
    masked_row_keys[concat_ranges(offsets[:-1], overlap_lengths)] = _NO_ROW_SENTINEL
    hashes = np.zeros(len(codes) + 1, np.uint32)
    keys = []
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + codes[shift:]) * _HASH_MULTIPLIER
        start_row_keys = row_keys[: len(hashes)]
        keys.append(
            (start_row_keys | hashes >> (32 - _FEATURE_BITS))[
                start_row_keys == masked_row_keys[shift:]
            ]
        )
    return _NgramCounts(
        *np.unique(np.concatenate(keys), return_counts=True),
        np.diff(offsets) - overlap_lengths,
    )


def _merge_ngram_counts(one: _NgramCounts, other: _NgramCounts) -> _NgramCounts:
    keys, inverse = np.unique(
        np.concatenate([one.keys, other.keys]), return_inverse=True
    )
    counts = np.bincount(inverse, np.concatenate([one.counts, other.counts])).astype(
        np.int64
    )
    return _NgramCounts(keys, counts, one.lengths + other.lengths)


def _compute_idf(labelled_df: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights. Each task emits one row per feature; an extra feature holds the document count."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in batches:
            doc_counts[-1] += len(batch)
            for rows in iter_slices(batch["text"], _SLICE_BYTES):
                doc_counts += np.bincount(
                    _count_ngrams(batch["text"][rows].to_pylist())[0].features,
                    minlength=len(doc_counts),
                )
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    partial_counts_df = labelled_df.select("text").mapInArrow(
        count_doc_freqs, "feature bigint, texts bigint"
    )
    doc_freqs = np.zeros(_NUM_FEATURES + 1)
    for feature, num_docs in (
        partial_counts_df.groupBy("feature").agg(F.sum("texts")).collect()
    ):
        doc_freqs[feature] = num_docs
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _sample_per_language(
    labelled_df: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Return n-gram counts for up to `sample_size` distinct texts per language, selected by lowest hash."""
    hashed_df = labelled_df.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    distinct_counts = (
        hashed_df.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(max_languages + 1)
    )
    if len(distinct_counts) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")
    # Prefilter to about twice the required fraction so the shuffle size does not grow with the corpus.
    fractions = [
        lit(value)
        for language, num_texts in distinct_counts
        for value in (language, (2 * sample_size + 20) / num_texts)
    ]
    candidates_df = hashed_df.where(
        col("draw") <= create_map(*fractions)[col("lang")] if fractions else lit(False)
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        counts, _ = _count_ngrams(texts.to_pylist())
        flat_arrays = counts.features.astype(np.int32), counts.weights.astype(np.int32)
        list_arrays = [
            pa.ListArray.from_arrays(counts.offsets, values) for values in flat_arrays
        ]
        return pa.StructArray.from_arrays(list_arrays, ["features", "counts"])

    counts = apply_in_slices(
        extract_features,
        "features array<int>, counts array<int>",
        col("text"),
        limit=_SLICE_BYTES,
    )
    deduped_df = top_n_per_key(candidates_df, ["lang", "draw"], ["text"], 1)
    return top_n_per_key(
        with_struct_fields(deduped_df, counts).drop("text"),
        ["lang"],
        ["draw"],
        sample_size,
    )


def _spherical_k_means(vectors: Vectors, k: int) -> np.ndarray:
    """Fit up to `k` L2-normalized centroids, initialized from the first rows. Empty clusters are dropped."""
    lengths = np.diff(vectors.offsets)
    assignments = np.minimum(np.arange(len(lengths)), k)
    for _ in range(_KMEANS_ITERATIONS):
        flat_indices = (
            np.repeat(assignments, lengths) * _NUM_FEATURES + vectors.features
        )
        sums = np.bincount(
            flat_indices, vectors.weights, (k + 1) * _NUM_FEATURES
        ).reshape(-1, _NUM_FEATURES)[:k]
        norms = np.linalg.norm(sums, axis=1)
        centroids = (sums[norms > 0] / norms[norms > 0, None]).astype(np.float32)
        assignments = vectors.dot(centroids).argmax(axis=0)
    return centroids


def _calibrate_model(model: LanguageModel, labelled_df: DataFrame) -> LanguageModel:
    """Return a copy of `model` with baseline similarities added and centroids below 50% precision pruned.

    Low-precision centroids come from clusters of mislabelled texts. Each language always keeps its best centroid.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        centroid_ids, similarities, log_lengths = model.nearest(texts.to_pylist())
        columns = [
            pa.array(model.labels[centroid_ids], pa.string()),
            *map(pa.array, (centroid_ids, similarities, log_lengths)),
        ]
        return pa.StructArray.from_arrays(
            columns, ["nearest", "centroid", "cosine", "size"]
        )

    schema = "nearest string, centroid bigint, cosine double, size double"
    scored_df = with_struct_fields(
        labelled_df,
        apply_in_slices(score_texts, schema, col("text"), limit=_SLICE_BYTES),
    )
    is_correct = col("nearest") == col("lang")
    stats = scored_df.groupBy(
        "nearest", "centroid", F.round("size").alias("size_class")
    ).agg(
        count("*").alias("texts"),
        count_if(is_correct).alias("right"),
        F.sum(when(is_correct, col("cosine").cast("decimal(7,6)")))
        .cast("double")
        .alias("cosines"),
    )
    stats = stats.toArrow().to_pandas().sort_values(["centroid", "size_class"])

    by_centroid = (
        stats.groupby("centroid")[["right", "texts"]]
        .sum()
        .reindex(range(len(model.labels)))
    )
    precision = (by_centroid["right"] / by_centroid["texts"]).fillna(0).to_numpy()
    best_precision = [
        precision[model.labels == language].max() for language in model.labels
    ]
    keep_mask = precision >= np.minimum(best_precision, 0.5)

    baselines = {}
    for language, language_stats in stats[stats["right"] > 0].groupby("nearest"):
        by_size = language_stats.groupby("size_class")[["cosines", "right"]].sum()
        # Anchor the baseline at (0, 0) so texts shorter than any training text get a lower threshold.
        baselines[language] = [0.0, *by_size.index], [
            0.0,
            *(by_size["cosines"] / by_size["right"]),
        ]
    return LanguageModel(
        model.idf, model.centroids[keep_mask], model.labels[keep_mask], baselines
    )
