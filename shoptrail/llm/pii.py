"""Detect PII in text using weak supervision and native Spark expressions.

High-recall patterns generate candidate spans, and regex, gazetteer and context labeling functions vote on
them. Expectation-maximisation estimates accuracies and soft labels from their agreement across the corpus,
and a logistic span classifier is trained on those labels. Well-formed e-mail addresses, IPv4 addresses, card
numbers and international phone numbers are *base* spans: they are reported regardless of the classifier score.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm import weak_supervision
from shoptrail.llm.columns import bind, exclusive_scan, text_or_empty
from shoptrail.llm.pii_patterns import (
    DETECTORS,
    KINDS,
    LABELING_FUNCTIONS,
    Detector,
    passes_base_check,
)
from shoptrail.ml.linear import sigmoid
from shoptrail.workspace import materialize

_CONTEXT_CHARACTERS = 40
_CONTEXT_BUCKETS = 16
_NUM_SPAN_FEATURES = 3
# L2 regularization strengths: one for kind and vote weights, one for span shape and context feature weights.
_VOTE_PENALTY, _TRAIT_PENALTY = 0.01, 10.0


@dataclass(frozen=True)
class SpanModel:
    """A fitted span classifier, with the estimated accuracy of each labeling function per PII kind."""

    weights: dict[str, float]
    accuracies: dict[str, dict[str, float]]

    def score(self, candidate: Column) -> Column:
        """Return the probability that a candidate is PII. Features unseen during training have zero weight."""
        weights = F.from_json(F.lit(json.dumps(self.weights)), "map<string, double>")
        feature_values = F.concat(F.array(F.lit(0)), candidate.votes, candidate.traits)
        feature_names = F.transform(
            feature_values,
            lambda value, index: F.concat_ws(":", candidate.kind, index, value),
        )
        terms = F.transform(
            feature_names, lambda name: F.coalesce(weights[name], F.lit(0.0))
        )
        return sigmoid(F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term))


def detect_pii(
    docs: DataFrame, model: SpanModel | None = None, min_score: float = 0.6
) -> DataFrame:
    """Return ``(doc_id, spans)`` for each ``(doc_id, text)`` row, fitting a model on the input if none is given.

    A span is ``(kind, start, end, is_base, score)``, with code point offsets and an exclusive end. Spans are
    sorted by kind in ``KINDS`` order, then by start. Non-base spans contained in another span are dropped.

    Null text is treated as empty and has no spans. Rows are scanned independently without a shuffle, so
    duplicate rows and null IDs are preserved. Other columns are ignored, and empty input produces empty output.
    """
    candidates_df = docs.select(
        "doc_id", candidates(text_or_empty()).alias("candidates")
    )
    if model is None:
        candidates_df = materialize(candidates_df)
        model = fit_span_model(candidates_df)
    return candidates_df.select(
        "doc_id",
        filter_accepted_spans(F.col("candidates"), model, min_score).alias("spans"),
    )


def candidates(text: Column) -> Column:
    """Return all detector matches as an array of ``(kind, start, end, is_base, votes, traits)`` structs."""

    def build_candidate(match: Column) -> Column:
        previous_word = F.lower(F.regexp_extract(match.before, r"(\p{L}*+)\P{L}*+$", 1))
        span_features = (
            F.least(F.floor(F.log2(F.length(match.value))), F.lit(7)),
            F.floor(
                3 * F.regexp_count(match.value, F.lit("[0-9]")) / F.length(match.value)
            ),
            F.pmod(F.hash(previous_word), _CONTEXT_BUCKETS),
        )
        return F.struct(
            *(match[name].alias(name) for name in ("kind", "start", "end")),
            (match.is_base & passes_base_check(match)).alias("is_base"),
            F.array(*(lf.vote(match) for lf in LABELING_FUNCTIONS)).alias("votes"),
            F.array(*span_features).cast("array<int>").alias("traits"),
        )

    return F.transform(
        F.flatten(
            F.transform(
                _applicable_detectors(text), lambda detector: _matches(text, detector)
            )
        ),
        build_candidate,
    )


def fit_span_model(candidates_df: DataFrame, base_rate: float = 0.3) -> SpanModel:
    """Fit a classifier on the ``candidates`` column. ``base_rate`` is the PII prior for a candidate with no votes."""
    pattern_counts = sorted(
        candidates_df.select(F.inline("candidates"))
        .groupBy("kind", "votes", "traits")
        .count()
        .collect()
    )
    prior_accuracies = np.array([lf.accuracy for lf in LABELING_FUNCTIONS])
    penalties = [_VOTE_PENALTY] * (1 + len(LABELING_FUNCTIONS)) + [
        _TRAIT_PENALTY
    ] * _NUM_SPAN_FEATURES
    weights, accuracies = {}, {}
    for kind, rows in groupby(pattern_counts, key=lambda row: row.kind):
        _, votes, span_features, counts = map(np.array, zip(*rows))
        estimated_accuracies = weak_supervision.estimate_accuracies(
            votes, counts, prior_accuracies
        )
        soft_labels = weak_supervision.posterior(votes, estimated_accuracies, base_rate)
        features = [
            _feature_names(kind, [0, *values])
            for values in np.hstack([votes, span_features]).tolist()
        ]
        weights |= weak_supervision.fit_logistic(
            features, soft_labels, counts, penalties
        )
        accuracies[kind] = dict(
            zip((lf.name for lf in LABELING_FUNCTIONS), estimated_accuracies.tolist())
        )
    return SpanModel(weights, accuracies)


def filter_accepted_spans(
    candidate_spans: Column, model: SpanModel, min_score: float = 0.6
) -> Column:
    """Filter an array of ``candidates`` to base spans and non-nested spans scoring at least ``min_score``."""

    def score_candidate(candidate: Column) -> Column:
        fields = (
            candidate[name].alias(name) for name in ("kind", "start", "end", "is_base")
        )
        return F.struct(*fields, model.score(candidate).alias("score"))

    def drop_nested_spans(spans: Column) -> Column:
        previous_max_ends = exclusive_scan(spans.end, F.greatest)
        return F.array_compact(
            F.zip_with(
                spans,
                previous_max_ends,
                lambda span, max_end: F.when(span.is_base | (span.end > max_end), span),
            )
        )

    accepted_spans = F.filter(
        F.transform(candidate_spans, score_candidate),
        lambda span: span.is_base | (span.score >= min_score),
    )
    pruned_spans = bind(
        _sorted_by(accepted_spans, lambda span: (span.start, -span.end, ~span.is_base)),
        drop_nested_spans,
    )
    return _sorted_by(
        pruned_spans,
        lambda span: (F.array_position(F.lit(list(KINDS)), span.kind), span.start),
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``. Overlapping spans are merged."""

    def replace_spans(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.slice(
                    inputs.characters, start.cast("int") + 1, (end - start).cast("int")
                ),
                "",
            )

        def redact_segment(span: Column, previous_max_end: Column) -> Column:
            placeholder = F.upper(F.format_string("[%s]", span.kind))
            return F.when(
                span.start >= previous_max_end,
                F.concat(slice_text(previous_max_end, span.start), placeholder),
            )

        segments = F.zip_with(
            inputs.spans, exclusive_scan(inputs.spans.end, F.greatest), redact_segment
        )
        return F.concat(
            F.array_join(segments, ""),
            slice_text(F.array_max(inputs.spans.end), F.size(inputs.characters)),
        )

    sorted_spans = _sorted_by(spans, lambda span: (span.start, -span.end))
    inputs = F.struct(
        F.split(text, "").alias("characters"), sorted_spans.alias("spans")
    )
    return F.when(F.size(spans) > 0, bind(inputs, replace_spans)).otherwise(text)


def _applicable_detectors(text: Column) -> Column:
    """Return the detectors whose ``hint`` prefilter matches the text, as an array of structs."""

    def to_struct_array(detectors: Iterable[Detector]) -> Column:
        return F.array(
            *(
                F.struct(
                    *(
                        F.lit(value).alias(name)
                        for name, value in detector._asdict().items()
                    )
                )
                for detector in detectors
            )
        )

    by_hint = groupby(
        sorted(DETECTORS, key=lambda detector: detector.hint),
        key=lambda detector: detector.hint,
    )
    return F.concat(
        *(
            F.when(text.rlike(hint), to_struct_array(detectors)).otherwise(F.array())
            for hint, detectors in by_hint
        )
    )


def _matches(text: Column, detector: Column) -> Column:
    """Return a detector's leftmost non-overlapping matches, with offsets from cumulative match and gap lengths."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(gap_start: Column, index: Column) -> Column:
            start = gap_start + F.length(gaps[index])
            return F.struct(
                detector.kind.alias("kind"),
                detector.is_base.alias("is_base"),
                start.alias("start"),
                (start + F.length(values[index])).alias("end"),
                values[index].alias("value"),
                F.right(gaps[index], F.lit(_CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[index + 1], F.lit(_CONTEXT_CHARACTERS)).alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(exclusive_scan(segment_lengths), build_match)

    def locate_matches_or_empty(values: Column) -> Column:
        matches = bind(
            F.split(text, detector.pattern), lambda gaps: locate_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return bind(
        F.regexp_extract_all(text, detector.pattern, 0), locate_matches_or_empty
    )


def _feature_names(kind: str, feature_values: Sequence[int]) -> list[str]:
    return [f"{kind}:{index}:{value}" for index, value in enumerate(feature_values)]


def _sorted_by(items: Column, key: Callable[[Column], tuple[Column, ...]]) -> Column:
    keyed_items = F.transform(
        items,
        lambda item: F.struct(F.struct(*key(item)).alias("key"), item.alias("item")),
    )
    return F.sort_array(keyed_items).item
