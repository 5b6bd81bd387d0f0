"""Tests for weakly supervised PII detection. All names, addresses, numbers and keys are fake."""

import hashlib
import random
import re

import numpy as np
import pytest

from logstrata.llm import pii
from logstrata.llm.weak_labels import estimate_reliabilities
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
    make_documents_with_ids,
)
from tests.support import (
    collect_dicts,
    get_physical_plan,
    read_table_rows,
    collect_sorted_tuples,
)

EXPECTED_PII = {
    "Write to jo.doe+x@mail.example.org, please": [
        ("email", "jo.doe+x@mail.example.org")
    ],
    "😀 from 203.0.113.9 and 203.0.113.256": [("ip", "203.0.113.9")],
    "paid by 4111 1111 1111 1111 today": [("card", "4111 1111 1111 1111")],
    "my visa card 4111 1111 1111 1112 has a typo": [("card", "4111 1111 1111 1112")],
    "ring +1 (202) 555-0143 or (202) 555-0199": [
        ("phone", "+1 (202) 555-0143"),
        ("local_phone", "(202) 555-0199"),
    ],
    "ssn 219-09-9999": [("national_id", "219-09-9999")],
    "pay to GB82WEST12345698765432 now": [("iban", "GB82WEST12345698765432")],
    "password=hunter2hunter2 and ghp_abcdefgh1ijklmnop": [
        ("secret", "hunter2hunter2"),
        ("secret", "ghp_abcdefgh1ijklmnop"),
    ],
    "ask Dr. Vorna Quill or Maria Quill": [
        ("name", "Vorna Quill"),
        ("name", "Maria Quill"),
    ],
}
CLEAN = [
    prose(0),
    "In 2024 the Red Bridge in New Quillton cost 1,250,000 and took 36 months.",
    "See commit 3f9a1c7e5b2d8f4a6c0e and ISBN 978-3-16-148410-1.",
    "Echo Echo Echo said the Quill Company at 10:45 on 2024-03-04.",
]


def digits(span: str) -> list[int]:
    return [int(char) for char in span if char.isdigit()]


def luhn(span: str) -> bool:
    terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(digits(span)[::-1])
    )
    return 13 <= len(digits(span)) <= 19 and sum(terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda span: 9 <= len(digits(span)) <= 15),
}


def assert_rule_based_spans(row: dict, text: str | None) -> None:
    spans = [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    assert (
        row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
    ), text
    assert set(spans) <= set(row["spans"].split(","))
    for kind in REFERENCE_RULES:
        assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)


@pytest.fixture(scope="module")
def classifier(spark):
    return pii.fit_span_classifier(make_documents(spark, [*EXPECTED_PII, *CLEAN]))


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.8, 0.62])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    is_correct = rng.random((50_000, 3)) < reliabilities
    has_vote = rng.random((50_000, 3)) < 0.7
    votes = np.where(is_correct, true_labels, -true_labels) * has_vote
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts) == pytest.approx(
        reliabilities, abs=0.025
    )


def test_classifier_adds_spans_without_false_positives(spark, classifier):
    detected_df = pii.detect_pii(
        make_documents(spark, [*EXPECTED_PII, *CLEAN]), classifier
    )
    spans = {
        row["text"]: [
            (s["kind"], row["text"][s["start"] : s["end"]]) for s in row["spans"]
        ]
        for row in collect_dicts(detected_df)
    }
    assert spans == EXPECTED_PII | dict.fromkeys(CLEAN, [])


def test_rule_based_spans_match_reference_on_random_text(spark):
    rng = random.Random(0)
    fragments = [
        *"+@..-  (_a😀\n",
        *"0 00 1 25 255 256 41111111 11111111 b.c 1.1.".split(),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=40)) for _ in range(1500)),
    ]
    rows = collect_dicts(
        pii.summarize_spans(pii.detect_pii(make_documents(spark, texts)))
    )
    assert len(rows) == len(texts)
    assert all(any(row[f"n_{kind}"] for row in rows) for kind in REFERENCE_RULES)
    for row in rows:
        assert_rule_based_spans(row, texts[row["doc_id"]])


def test_scans_sample_corpus_without_python_udfs_or_shuffle(spark, shop_dir):
    report_df = pii.personal_data_report(spark, shop_dir)
    rows_by_id = {row["doc_id"]: row for row in collect_dicts(report_df)}
    for doc in read_table_rows(shop_dir, "documents"):
        assert_rule_based_spans(rows_by_id[doc["doc_id"]], doc["text"])
        assert re.search("[0-9]", doc["text"]) or not rows_by_id[doc["doc_id"]]["spans"]
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(report_df))


def test_redacts_long_and_adversarial_texts_in_linear_time(spark, classifier):
    adversarial = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "+1" + " " * 300_000,
    ]
    texts = [*adversarial, "a@b" + ".c" * 150_000, "é a@b.c " * 3000]
    rows = collect_sorted_tuples(
        pii.redact_pii(make_documents(spark, texts), classifier)
    )
    redacted = [text for _, text in rows]
    assert redacted == [*adversarial, "[EMAIL]", "é [EMAIL] " * 3000]


def test_redaction_merges_overlaps_and_preserves_rows_and_columns(spark, classifier):
    text = "😀 1.2.3.4@host.example\ufeff and 203.0.113.9"
    rows = [(1, text), (1, text), (2, None), (3, ""), (None, CLEAN[1])]
    docs_df = with_conflicting_columns(
        make_documents_with_ids(spark, rows), "n_chars", "spans", "kind"
    )
    redacted = "😀 [IP]\ufeff and [IP]"
    assert collect_sorted_tuples(pii.redact_pii(docs_df, classifier)) == [
        (
            id_,
            expected_text,
            None if expected_text is None else len(expected_text),
            *["mine"] * 4,
        )
        for id_, expected_text in [(1, redacted), (1, redacted), *rows[2:]]
    ]


def test_redaction_needs_no_training_for_empty_input_or_no_candidates(spark):
    assert collect_sorted_tuples(pii.redact_pii(make_documents(spark, []))) == []
    assert collect_sorted_tuples(pii.redact_pii(make_documents(spark, ["plain"]))) == [
        (0, "plain")
    ]
