import random
import re

import pytest

from shoptrail.llm import plans
from shoptrail.llm.license_templates import TEMPLATES, LicenseTemplate
from shoptrail.llm.licenses import (
    DEFAULT_MATCH_CONFIG,
    find_licenses,
    build_license_report,
)
from tests.llm.support import (
    documents,
    random_words,
    uses_python_workers,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_rows

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def word_shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def reference_containments(texts):
    for template in TEMPLATES:
        template_shingles = set(word_shingles(template.text))
        stride = DEFAULT_MATCH_CONFIG.stride(len(template_shingles))
        for doc_id, text in texts.items():
            doc_shingles = word_shingles(text)
            max_overlap = max(
                len(
                    template_shingles.intersection(
                        doc_shingles[start : start + 3 * stride]
                    )
                )
                for start in range(0, len(doc_shingles), stride)
            )
            if 5 * max_overlap >= 4 * len(template_shingles):
                yield doc_id, template.name, max_overlap / len(template_shingles)


def test_retrieval_finds_all_windows_meeting_containment_threshold(spark, as_if_large):
    # Deliberately corrupt the template texts so that many containment scores fall near the threshold.
    rng, texts = random.Random(0), {}
    for doc_id, template in enumerate(TEMPLATES * 3):
        words = [
            word if rng.random() > 0.06 else f"{word} typo"
            for word in template.text.split()
        ]
        texts[doc_id] = " ".join(
            [
                *random_words(doc_id, rng.randint(0, 70)),
                *words,
                *random_words(-doc_id, 9),
            ]
        )
    expected = list(reference_containments(texts))
    assert sum(containment < 0.9 for *_, containment in expected) > 10
    assert_rows(
        find_licenses(documents(spark, texts)),
        expected,
        "doc_id",
        "template",
        "containment",
    )


def test_each_template_reports_only_its_own_license(spark):
    docs = documents(
        spark,
        {
            doc_id: f"Some text. {template.text.upper()} More."
            for doc_id, template in enumerate(TEMPLATES)
        },
    )
    report = build_license_report(docs, find_licenses(docs))
    assert {row.doc_id: row.licenses for row in report.collect()} == {
        doc_id: [template.license] for doc_id, template in enumerate(TEMPLATES)
    }
    assert not uses_python_workers(report)


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark):
    two_notices = "Released under the MIT license. All\nrights  reserved!"
    rows = [
        (1, None),
        (2, ""),
        (3, "all rights"),
        (4, two_notices),
        (4, two_notices),
        (None, two_notices),
        (5, "word " * 300_000 + "CC0 1.0"),
        (6, two_notices * 3_000),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    matches = find_licenses(docs)
    expected_spans = [(4, 1, 5), (4, 5, 8), (5, 300_000, 300_003), (6, 1, 5), (6, 5, 8)]
    assert_rows(matches, expected_spans, "doc_id", "first_word", "end_word")
    expected_terms = [
        (1, None),
        (2, None),
        (3, None),
        *[(4, "proprietary")] * 2,
        (None, None),
        (5, "public_domain"),
        (6, "proprietary"),
    ]
    assert_rows(build_license_report(docs, matches), expected_terms, "doc_id", "terms")
    assert find_licenses(documents(spark, [])).isEmpty()


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        find_licenses(
            documents(spark, []),
            [LicenseTemplate("short", "MIT", "permissive", "MIT License")],
        )


@pytest.mark.parametrize("size", [1, 2, 7, 13, 52, 5_000])
def test_lsh_bands_bound_false_negative_rate_for_any_template_size(size):
    collision_probability = (
        DEFAULT_MATCH_CONFIG.least_similarity(size) ** DEFAULT_MATCH_CONFIG.band_rows
    )
    assert (1 - collision_probability) ** DEFAULT_MATCH_CONFIG.bands(
        size
    ) <= DEFAULT_MATCH_CONFIG.max_miss
    assert 2 * DEFAULT_MATCH_CONFIG.stride(size) >= 1.25 * size


def test_document_licenses_matches_sample_notices_exactly(spark, medium_tables):
    expected = [
        (
            doc["doc_id"],
            ",".join(
                sorted(
                    name for notice, name in NOTICES.items() if notice in doc["text"]
                )
            ),
        )
        for doc in read_table_rows(medium_tables, "documents")
    ]
    assert_rows(
        plans.document_licenses(spark, medium_tables), expected, "doc_id", "licenses"
    )
