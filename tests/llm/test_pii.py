"""All names, addresses, numbers and keys in this module are synthetic test data."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.llm import pii, plans, weak_supervision
from tests.llm.support import (
    documents,
    uses_python_workers,
    read_table_rows,
    with_clashing_columns,
)


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}
EXTENDED_PII_CASES = [
    ("Call me on {} tomorrow", "phone", "(415) 555-0132"),
    ("SSN: {}", "ssn", "219-09-9999"),
    ("pay to {} today", "iban", "GB82 WEST 1234 5698 7654 32"),
    ("amex {} exp 01/30", "card", "3782 822463 10005"),
    ('api_key = "{}"', "secret", "q8Zr41mmLx07TtaB95cdEw"),
    ("she was born on {}.", "birth_date", "1984-02-29"),
    ("we met {}, who agreed", "name", "Maria Quillfeather"),
    ("ask Dr. {} first", "name", "Ondine Vexley"),
    ("lives at {}, Apt 4", "address", "12 Marzipan Street"),
    ("write to {}", "email", "nobody [at] example [dot] org"),
    ("login from {} failed", "ip", "2001:db8::8a2e:370:7334"),
]
PII_FREE_TEXTS = [
    "The meeting of 2024-03-01 at 10:30:15 in Harbor City drew 12 000 people.",
    "order 415-555-0132 has shipped, commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b",
    "The Robert Plinth Foundation owns card 4111 1111 1111 1112 and build 300.1.2.3",
    "Der Der Der Der",
]


def base_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_spans(spark, texts, model=None):
    detected_df = pii.detect_pii(
        with_clashing_columns(documents(spark, list(enumerate(texts)))), model
    )
    assert not uses_python_workers(detected_df)
    return [row.spans for row in sorted(detected_df.collect())]


def test_base_spans_match_reference_regexes(spark):
    parts = [
        *"1.@+- (a😀é\n_",
        "255",
        "256.",
        "007.",
        "a.b@c.d",
        "4111 1111-1111 1111",
        "+49 30 1234",
        "1.2.3.4",
        "٣",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(1_500)
    ] + [None, "a@b.c_d@e.f"]
    detected = detect_spans(spark, texts)
    assert [[span[:3] for span in spans if span.is_base] for spans in detected] == list(
        map(base_spans, texts)
    )


def test_classifier_detects_extended_pii_without_false_positives(spark):
    texts = (
        [template.format(value) for template, _, value in EXTENDED_PII_CASES]
        + PII_FREE_TEXTS
        + ["phone +1 (415) 555-0132"]
    )
    detected = [
        [(span.kind, text[span.start : span.end]) for span in spans]
        for text, spans in zip(texts, detect_spans(spark, texts))
    ]
    assert detected == [
        *([case[1:]] for case in EXTENDED_PII_CASES),
        *[[]] * len(PII_FREE_TEXTS),
        [("phone", "+1 (415) 555-0132")],
    ]


def test_fitted_model_redacts_unseen_texts(spark):
    train_df = documents(spark, {1: "Call 212-555-0199", 2: "order 212-555-0188"})
    candidates_df = train_df.select(pii.candidates(F.col("text")).alias("candidates"))
    text = F.col("text")
    redacted = pii.redact(
        text,
        pii.filter_accepted_spans(
            pii.candidates(text), pii.fit_span_model(candidates_df)
        ),
    )
    docs_df = documents(
        spark, {1: "😀 tel 646-555-0111 or me@10.0.0.1.example!", 2: None, 3: "nothing"}
    )
    assert [row[0] for row in docs_df.select(redacted).collect()] == [
        "😀 tel [PHONE] or [EMAIL]!",
        None,
        "nothing",
    ]


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "7" * 100_000 + " @ " + "a" * 300_000 + " x@y.zz",
        "a@" + "b." * 50_000 + "c",
        "1.2.3.4, " * 3_000,
    ]
    long_run_spans, long_domain_spans, ip_spans = detect_spans(spark, texts)
    assert [span[:3] for span in long_run_spans] == [("email", 400_004, 400_010)]
    assert [span[:3] for span in long_domain_spans] == [("email", 0, 100_003)]
    assert [span.start for span in ip_spans] == list(range(0, 27_000, 9))


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    detected = pii.detect_pii(
        documents(spark, [(1, "a@b.cc"), (1, "a@b.cc"), (None, "a@b.cc")])
    ).collect()
    assert [len(row.spans) for row in detected] == [1, 1, 1]
    assert pii.detect_pii(documents(spark, [])).collect() == []


def test_pii_query_reports_base_spans_for_every_document(spark, medium_tables):
    rows_by_id = {
        row.doc_id: row for row in plans.personal_data(spark, medium_tables).collect()
    }
    for doc in read_table_rows(medium_tables, "documents"):
        row, spans = rows_by_id.pop(doc["doc_id"]), base_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        secret_spans = [
            f"secret:{match.start(1)}:{match.end(1)}"
            for match in re.finditer(r'token = "(\w+)"', doc["text"])
        ]
        assert row.spans == ",".join(serialized_spans + secret_spans)
    assert not rows_by_id


def test_estimates_labeling_function_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.6, 0.7])
    labels = rng.choice([-1, 1], size=(40_000, 1))
    votes = np.where(rng.random((40_000, 4)) < accuracies, labels, -labels) * (
        rng.random((40_000, 4)) < 0.7
    )
    patterns, pattern_indices, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    estimated = weak_supervision.estimate_accuracies(patterns, counts, np.full(4, 0.75))
    assert estimated == pytest.approx(accuracies, abs=0.02)

    features = [
        [f"{index}:{vote}" for index, vote in enumerate(pattern)]
        for pattern in patterns
    ]
    weights = weak_supervision.fit_logistic(
        features, weak_supervision.posterior(patterns, estimated), counts, [0.01] * 4
    )
    margins = np.array([sum(map(weights.get, names)) for names in features])[
        pattern_indices.ravel()
    ]
    is_positive = labels.ravel() > 0
    assert (
        np.mean((margins > 0) == is_positive)
        > np.mean((votes.sum(axis=1) > 0) == is_positive) + 0.03
    )
