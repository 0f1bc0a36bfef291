"""PII detection using weak supervision.

Labelers vote on every candidate span in the corpus. Spark counts each combination of votes and extra features; the
number of combinations is bounded regardless of corpus size. From those counts, expectation-maximisation estimates
each labeler's reliability without ground truth (Dawid and Skene). The inferred labels train the final span
classifier, one logistic regression per PII kind. The classifier only adds to the spans found by the fixed patterns.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, make_valid_utf8

from playlake.llm.columns import SLICE_BYTES, apply_in_slices, sanitize_text
from playlake.llm.pii_labelers import PII_KINDS, Candidate, extract_extra_features
from playlake.llm.pii_patterns import BASE_PII_KINDS, Span, find_base_spans

# Prior labeler accuracy and its weight in pseudo-votes. Estimates are clipped so they are never worse than chance.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.8, 10
_RELIABILITY_RANGE = (0.5, 0.99)

_EM_ITERATIONS, _NEWTON_STEPS = 100, 50
_NUM_EXTRA_FEATURES = len(extract_extra_features(Candidate("", "", "")))
_KIND_ORDER = {kind: index for index, kind in enumerate([*BASE_PII_KINDS, *PII_KINDS])}
_SLICE_BYTES = 8 * SLICE_BYTES

_SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int,score:double,base:boolean>>"
_SPAN_TYPES = (pa.string(), pa.int32(), pa.int32(), pa.float64(), pa.bool_())
_SPANS_ARROW_TYPE = pa.list_(pa.struct(zip(Span._fields, _SPAN_TYPES, strict=True)))
_EVIDENCE_SCHEMA = "array<struct<kind:string,features:array<tinyint>>>"
_EVIDENCE_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("features", pa.list_(pa.int8()))])
)


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler reliabilities and classifier weights (votes, extra features, intercept) for each PII kind."""

    reliabilities: dict[str, dict[str, float]]
    weights: dict[str, np.ndarray]

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        spans_by_row = [[] for _ in range(len(texts))]
        for row, text in _filter_by_trigger(texts, "[0-9@]"):
            spans_by_row[row] += find_base_spans(text)
        for row, kind, start, end, features in _find_candidates(texts):
            if (score := float(_sigmoid(self.weights[kind] @ [*features, 1]))) > 0.5:
                spans_by_row[row].append(Span(kind, start, end, score, base=False))
        return [_drop_covered_spans(spans) for spans in spans_by_row]


def fit_span_model(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Fit the model on all candidate spans in the corpus.

    A PII kind with no candidates (e.g. in an empty table) weights its labelers equally.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        features_by_row = [[] for _ in range(len(texts))]
        for row, kind, _, _, features in _find_candidates(texts):
            features_by_row[row].append((kind, features))
        return pa.array(features_by_row, _EVIDENCE_ARROW_TYPE)

    candidate_features = apply_in_slices(
        extract_features, _EVIDENCE_SCHEMA, sanitize_text(text_col), limit=_SLICE_BYTES
    )
    candidates_df = docs.select(candidate_features.alias("candidates")).select(
        inline("candidates")
    )
    feature_counts = sorted(candidates_df.groupBy("kind", "features").count().collect())

    reliabilities, weights = {}, {}
    for name, kind in PII_KINDS.items():
        kind_rows, num_labelers = [
            row for row in feature_counts if row.kind == name
        ], len(kind.labelers)
        features = np.array([[*row.features, 1] for row in kind_rows], float).reshape(
            -1, num_labelers + _NUM_EXTRA_FEATURES + 1
        )
        counts = np.array([row["count"] for row in kind_rows], float)
        reliability, posterior = estimate_reliabilities(
            features[:, :num_labelers], counts
        )
        reliabilities[name] = dict(
            zip(kind.labelers, reliability.tolist(), strict=True)
        )
        weights[name] = _train_classifier(
            features,
            posterior,
            counts,
            np.pad(_log_odds(reliability), (0, _NUM_EXTRA_FEATURES + 1)),
        )
    return SpanModel(reliabilities, weights)


def with_pii_spans(
    docs: DataFrame, model: SpanModel, text_col: str = "text"
) -> DataFrame:
    """Add a `spans` column listing the PII in each full text as `kind`, `start`, `end`, `score` and `base`.

    Offsets are in code points. Spans are sorted by start, then by kind, with base kinds first. All base spans are
    kept, even if they overlap; a predicted span is dropped if another span covers it. Null and empty texts have no
    spans. All rows (including duplicates) and other columns are preserved; an existing `spans` column is replaced.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(model.spans(texts), _SPANS_ARROW_TYPE)

    return docs.withColumn(
        "spans",
        apply_in_slices(
            detect_spans, _SPANS_SCHEMA, sanitize_text(text_col), limit=_SLICE_BYTES
        ),
    )


def redact(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Replace each span found by `with_pii_spans` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged under the first span's kind. Null texts stay null. All rows and other columns are
    preserved.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = model.spans(texts)
        masked_texts = [
            _mask_spans(texts[row].as_py(), spans)
            for row, spans in enumerate(spans_by_row)
            if spans
        ]
        return pc.replace_with_mask(
            texts, pa.array(map(bool, spans_by_row)), pa.array(masked_texts, texts.type)
        )

    return docs.withColumn(
        text_col,
        apply_in_slices(
            redact_batch, "string", make_valid_utf8(text_col), limit=_SLICE_BYTES
        ),
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy (excluding abstentions) and the probability that each row of `votes` is PII.

    Row i was observed `counts[i]` times. Assumes independent labeler errors and equal class priors.
    """
    reliability = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(_EM_ITERATIONS):
        posterior = _sigmoid(votes @ _log_odds(reliability))
        expected_correct = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        estimate = (expected_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        reliability = estimate.clip(*_RELIABILITY_RANGE)
    return reliability, _sigmoid(votes @ _log_odds(reliability))


def _train_classifier(
    features: np.ndarray, posterior: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to the inferred labels, weighted by confidence and regularized towards `prior`.

    Counts are log-scaled so that boilerplate in, say, a third of the documents does not dominate the fit.
    """
    sample_weights = np.log1p(counts) * np.abs(2 * posterior - 1)
    weights = prior
    # Böhning's bound on the Hessian guarantees that no Newton step overshoots.
    hessian_bound = features.T * sample_weights @ features / 4 + np.eye(len(prior))
    for _ in range(_NEWTON_STEPS):
        gradient = (
            (sample_weights * (_sigmoid(features @ weights) - (posterior > 0.5)))
            @ features
            + weights
            - prior
        )
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return weights


def _filter_by_trigger(texts: pa.Array, trigger: str) -> Iterator[tuple[int, str]]:
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, trigger))
    return zip(
        row_indices.to_pylist(), texts.take(row_indices).to_pylist(), strict=True
    )


def _find_candidates(texts: pa.Array) -> Iterator[tuple[int, str, int, int, list[int]]]:
    for name, kind in PII_KINDS.items():
        for row, text in _filter_by_trigger(texts, kind.trigger):
            yield from ((row, name, *evidence) for evidence in kind.evidence(text))


def _drop_covered_spans(spans: list[Span]) -> list[Span]:
    retained_spans, max_end = [], 0
    for span in sorted(
        spans, key=lambda span: (span.start, -span.end, _KIND_ORDER[span.kind])
    ):
        if span.base or span.end > max_end:
            retained_spans.append(span)
        max_end = max(max_end, span.end)
    return sorted(retained_spans, key=lambda span: (span.start, _KIND_ORDER[span.kind]))


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))
