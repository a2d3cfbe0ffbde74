"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formlake.llm.pii import find_personal_data, fit_detector, redact_personal_data
from formlake.llm.pii_candidates import find_strict_spans
from formlake.llm.pii_examples import generate_synthetic_annotations
from tests.llm.corpora import collect_by_key, create_documents_df, generate_text


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(extract_digits(value)[::-1])
    )
    return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(
        generate_synthetic_annotations(
            create_documents_df(
                spark, [(key, generate_text(key, 50)) for key in range(20)]
            )
        )
    )


@settings(max_examples=1000, database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.+ -()é07", "a@b.c", "1.2", ".255", ".0256", "+1 ", "4111 ", "1111"]
        ),
        max_size=25,
    )
)
def test_strict_spans_match_reference_patterns(fragments):
    text = "".join(fragments)
    assert find_strict_spans(text) == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_model_redacts_pii_missed_by_strict_patterns_without_false_positives(
    spark, detector
):
    expected_redactions = {
        "Please call me on (415) 555-0132 tomorrow.": "Please call me on [PHONE] tomorrow.",
        "Write to jane.doe [at] example [dot] org for more.": "Write to [EMAIL] for more.",
        "Paid with card 4111 1111 1111 1111 12/27 today": "Paid with card [CARD] 12/27 today",
        "The SSN is 078-05-1120, they said.": "The SSN is [NATIONAL_ID], they said.",
        "Login from 2001:db8::8a2e:7334 failed": "Login from [IP] failed",
        "😀 ann@example.com, 192.0.2.7 and +44 20 7946 0958.": "😀 [EMAIL], [IP] and [PHONE].",
        "Phone: 4155550132": "Phone: [PHONE]",
    }
    non_pii_texts = [
        "Order 4155550132 left on 2024-03-15 and cost $1234567.89.",
        "ISBN 978-3-16-148410-0 covers 1990-2020.",
        "The number 4111111111111112 fails its check.",
        "Licensed under the Apache License, Version 2.0.",
        "",
        None,
    ]
    cases = [*expected_redactions.items(), *zip(non_pii_texts, non_pii_texts)]
    docs = create_documents_df(
        spark, [(key, text) for key, (text, _) in enumerate(cases)]
    )
    redacted_df = redact_personal_data(docs, detector)
    assert redacted_df.dtypes == docs.dtypes
    assert collect_by_key(redacted_df, "text", "n_chars") == {
        key: (expected, len(expected or "")) for key, (_, expected) in enumerate(cases)
    }


def test_held_out_precision_and_recall(spark, detector):
    held_out_df = generate_synthetic_annotations(
        create_documents_df(spark, [(0, generate_text("other", 100))]), examples=2000
    )
    rows = find_personal_data(held_out_df, detector).collect()
    expected, predicted = (
        {
            (row_index, offset)
            for row_index, row in enumerate(rows)
            for span in row[column]
            for offset in range(span.start, span.end)
        }
        for column in ("spans", "findings")
    )
    assert len(expected & predicted) / len(expected) >= 0.97
    assert len(expected & predicted) / len(predicted) >= 0.93


def test_detects_pii_at_end_of_very_long_texts(detector):
    texts = [f"{filler * 500_000} ann@example.com" for filler in ("a", "7", "ab ")]
    for text, findings in zip(texts, detector.find(pa.array(texts))):
        assert findings == [("email", len(text) - 15, len(text), 1.0, True)]


def test_fit_rejects_annotations_without_candidates(spark):
    schema = "text string, spans array<struct<kind:string,start:long,end:long>>"
    with pytest.raises(ValueError, match="nothing that looks"):
        fit_detector(spark.createDataFrame([(None, None), ("plain", [])], schema))
