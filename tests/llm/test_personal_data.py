"""Test PII detection, deobfuscation and masking. All addresses and numbers are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm.personal_data import (
    find_personal_data,
    find_spans,
    mask,
    mask_personal_data,
)
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.llm.made_up import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(extract_digits(str(digit * (1 + position % 2))))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda candidate: 12 <= len(extract_digits(candidate)) <= 19
        and passes_luhn(extract_digits(candidate)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"a.@@ -+(é1",
    "0000 ",
    "0000",
    "256",
    "1.2",
    ".00255",
    "b.c",
    "@d.ee",
    "+1 55",
]
TEXT_FRAGMENTS += [" dot ", "[at]", "two", "\u200b"]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_unobfuscated_spans_are_leftmost_matches_that_pass_validation(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == sorted(
        expected, key=lambda span: span[1]
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "ann.lee [at] example [dot] org"),
        ("email", "ann dot lee at mail dot example dot org"),
        ("email", "ann(AT)example.org"),
        ("email", "аnn＠exаmple．org"),
        ("email", "ann\u200b@\u200bexample.o\xadrg"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("ip", "192[.]0[.]2[.]1"),
        ("card", "four one one one 1111 １１１１ one-one-one-ONE"),
        ("phone", "plus one 555 zero one zero ٠١٢٣"),
    ],
)
def test_obfuscated_identifier_maps_to_exact_original_offsets(kind, disguised):
    prefix = "😀 Two\u200b notes (dot) from: "
    assert find_spans(f"{prefix}{disguised}, thanks") == [
        (kind, len(prefix), len(prefix + disguised), True)
    ]
    assert mask(f"{prefix}{disguised}, thanks") == f"{prefix}[{kind.upper()}], thanks"


@pytest.mark.parametrize(
    "text",
    [
        "Find us at example.org.",
        "Meet (at) 10.30",
        "Someone rang at nine.",
        "Привет, мир",
    ],
)
def test_text_without_pii_is_unchanged(text):
    assert mask(text) == text


@pytest.mark.parametrize(
    "address",
    ["ann dot lee at example dot org", "ann.lee@example.org", "ann at example dot org"],
)
@pytest.mark.parametrize("at", ["at", "AT"])
def test_word_at_adjacent_to_email_is_not_masked(address, at):
    assert mask(f"Reach me {at} {address} at noon") == f"Reach me {at} [EMAIL] at noon"


def test_scans_long_repetitive_input_in_linear_time():
    start = time.process_time()
    for fragment in ("a", "7", "1.", "a@", "+1 ", " at a", " at a_dot_", "one "):
        find_spans(fragment * 30_000)
    assert time.process_time() - start < 10


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [*make_edge_case_documents(), (1, "x " * 100_000 + "ann@example.org")]
    result_df = find_personal_data(
        with_conflicting_columns(documents(spark, rows), "spans")
    )
    assert_rows_equal(
        result_df.selectExpr("doc_id", "inline(spans)"),
        [(1, "email", 200_000, 200_015, False)],
    )
    assert result_df.filter("size(spans) = 0").count() == len(rows) - 1
    expected_df = with_conflicting_columns(
        documents(spark, [*rows[:-1], (1, "x " * 100_000 + "[EMAIL]")])
    )
    assert_rows_equal(
        mask_personal_data(with_conflicting_columns(documents(spark, rows))),
        to_sorted_rows(expected_df),
    )
    assert_rows_equal(find_personal_data(documents(spark, [])), [])
