"""Test line filtering rules on examples, and document metrics against a pure Python reference."""

import random
import re
from collections import Counter

from ledgerlens.llm.line_quality import assess_lines
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm.made_up import (
    documents,
    make_edge_case_documents,
    make_random_text,
    with_conflicting_columns,
)

MEASURE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    base_failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(3)
    fragments, weights = ["a ", "b ", "A ", "\n", "\r\n", "#| ", "😀\t"], [
        30,
        12,
        1,
        6,
        1,
        1,
        1,
    ]
    rows = [
        (n, "".join(rng.choices(fragments, weights, k=n))) for n in range(120)
    ] + make_edge_case_documents()
    result_df = assess_lines(
        with_conflicting_columns(documents(spark, rows), "kept", "n_words")
    )
    assert_rows_equal(
        result_df.select(*MEASURE_COLUMNS),
        [(doc_id, *compute_expected_measures(text or "")) for doc_id, text in rows],
    )
    assert result_df.where("base_failed AND kept").isEmpty()


def test_removes_failing_lines_and_rejects_heavily_filtered_documents(spark):
    valid_lines = [
        make_random_text(1, 60) + ".",
        "",
        "She said: “Yes.”",
        make_random_text(2, 50) + " on the privacy policy. And so on",
    ]
    invalid_lines = [
        "Home | News | Shop.",
        "Sign in",
        "Copyright © 2020. All rights reserved.",
        "no end",
        "BUY!! NOW!! $$$.",
    ]
    rows = [
        (
            1,
            "\n".join(
                [
                    invalid_lines[0],
                    *valid_lines[:2],
                    *invalid_lines[1:],
                    *valid_lines[2:],
                ]
            ),
        ),
        (2, "\n".join([valid_lines[2], *invalid_lines])),
        (3, None),
    ]
    result_df = assess_lines(documents(spark, rows))
    removed_count_columns = [
        f"n_{rule}_lines" for rule in ("navigation", "boilerplate", "punctuation")
    ]
    assert_rows_equal(
        result_df.select("doc_id", *removed_count_columns, "clean_text", "kept"),
        [
            (1, 2, 1, 2, "\n".join(valid_lines), True),
            (2, 2, 1, 2, valid_lines[2], False),
            (3, 0, 0, 0, "", False),
        ],
    )
    assert_rows_equal(result_df.where("base_failed").select("doc_id"), [(3,)])


def test_handles_empty_input_and_avoids_shuffles_and_python_udfs(spark):
    assert_rows_equal(assess_lines(documents(spark, [])), [])
    plan = get_physical_plan(assess_lines(spark.range(3).selectExpr("string(id) text")))
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
