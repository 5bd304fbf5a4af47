"""Test PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchside.llm import queries
from pitchside.llm.pii import detect_pii, find_spans, default_transducers
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    write_data_dir,
    create_test_df,
    read_generated_documents,
    make_edge_case_documents,
)

TRANSDUCERS = default_transducers()
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn = sum(
                sum(map(int, str(digit * (1 + index % 2))))
                for index, digit in enumerate(reversed(digits))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@pytest.mark.parametrize(
    "kind, written",
    [
        ("email", "ann.lee [at] mail [dot] example (DOT) org"),
        ("email", "ann at example dot org"),
        ("email", "ann at example dot it"),
        ("email", "ann at example dot co dot jp"),
        ("email", "ann  at  example \t dot  com"),
        ("email", "ANN AT MAIL DOT EXAMPLE DOT MUSEUM"),
        ("email", f"ann at {'host dot ' * 12}org"),
        ("email", "ann  [at]  example dot photography"),
        ("email", "ann(at)example dot org"),
        ("email", "ann at example[.]org"),
        ("email", "ann @ example.org"),
        ("email", "аn\u200bn＠еxample。οrg"),
        ("phone", "plus four one seven nine five five five zero one two three"),
        ("phone", "+49 drei null 5550-12 neun"),
        ("phone", "＋１ (２０２) ５５５-０１４３"),
        ("ip", "one nine two dot zero dot two dot seven"),
        ("ip", "192[.]0[.]2[.]17"),
        ("card", "4111 1l11 1111 111I"),
        ("card", "𝟒𝟏𝟏𝟏\u00a0١١١١\u00a01111\u00a01111"),
    ],
)
def test_obfuscated_identifier_maps_to_original_offsets(kind, written):
    text = f"😀 e\u200b\u200bin (at) two three: {written}, end"
    assert [
        (span.kind, text[span.start : span.end], span.disguised)
        for span in find_spans(text, TRANSDUCERS)
    ] == [(kind, written, True)]


@pytest.mark.parametrize(
    "text",
    [
        "look at this dot product",
        "stare at the dot in the middle",
        "good at computing dot products",
        "meet @ noon.It is late",
        "read it at example.org",
        "meet @ noon.Then go",
        "one two three go",
        "un " * 17,
        "un 4111111111111110",
        "1.2.3.456",
    ],
)
def test_no_false_positives_in_prose(text):
    assert find_spans(text, TRANSDUCERS) == []


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.-_ +()07é",
                "25",
                "4111",
                "1111",
                "b.c",
                "1.2",
                " dot ",
                "[at]",
                "one ",
                "\u200b",
            ]
        ),
        max_size=40,
    )
)
def test_unobfuscated_spans_match_regex_reference(parts):
    text = "".join(parts)
    spans = find_spans(text, TRANSDUCERS)
    assert [span[:3] for span in spans if not span.disguised] == list(
        reference_spans(text)
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "7",
        "a.",
        "a@",
        "l",
        "+1(",
        " at a",
        " (",
        "two ",
        " ",
        "  at",
        " at a dot b",
    ],
)
def test_long_repetitive_input_takes_linear_time(unit):
    assert find_spans(f"{unit * 100_000} @ .", TRANSDUCERS) == []


def test_personal_data_reports_spans_for_every_row(spark, medium_data, tmp_path):
    rows = [
        *read_generated_documents(medium_data),
        *make_edge_case_documents(),
        (1, "😀 a@b.c_d@e.f 010.0.0.255.9", "a"),
    ]
    expected = []
    for doc_id, text, _ in rows:
        spans = list(reference_spans(text))
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(kind == span[0] for span in spans) for kind in PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    rows.append((2, "to ann [at] example.org", "a"))
    expected.append((2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), "email:3:23"))
    assert_same_rows(
        queries.personal_data(spark, write_data_dir(tmp_path, documents=rows)), expected
    )


def test_overlapping_spans_are_redacted_once(spark):
    expected = {
        "jоhn@example.org or 192.0.2.1!": "[EMAIL] or [IP]!",
        "root@192.0.2.1 é": "[EMAIL] é",
        "nothing": "nothing",
        "": "",
        None: None,
    }
    actual_df = detect_pii(
        create_test_df(spark, [(None, text, None) for text in expected])
    )
    assert_same_rows(actual_df.select("text", "redacted_text"), expected.items())
    assert_extra_columns_preserved(actual_df)
