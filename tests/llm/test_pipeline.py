"""Test that each pipeline stage removes or modifies exactly the rows it targets."""

import pyarrow.parquet as pq

import corpus_pipeline
from ledgerlens.llm.batches import persist_as_table
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.llm.made_up import (
    make_edge_case_documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.made_up import make_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    input_rows = [
        (
            doc_id,
            text,
            None,
            f"s{doc_id % 3}" if doc_id else None,
            len(text) if text else None,
        )
        for doc_id, text in rows
    ]
    return with_conflicting_columns(
        make_df(spark, input_rows, SCHEMA), "score", "n_hit", "spans"
    )


def write_inputs(spark, data_dir, docs_df, label_rows, benchmark_rows) -> str:
    pq.write_table(docs_df.toArrow(), data_dir / "documents.parquet")
    pq.write_table(
        make_df(spark, label_rows, "doc_id long, toxic int").toArrow(),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        make_df(spark, benchmark_rows, "item_id long, text string").toArrow(),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_changes_only_targeted_rows(spark, tmp_path):
    # The toxic words and the email address are synthetic test data.
    clean_rows = [
        (n, make_random_text(n, 60, vocabulary=300)) for n in range(200)
    ] + list(dict.fromkeys(make_edge_case_documents()))
    toxic_rows = [
        (n, make_random_text(n, 60, vocabulary=300) + " grunk blarg grunk")
        for n in range(200, 240)
    ]
    duplicate_rows = [
        (300, clean_rows[1][1]),
        (301, clean_rows[2][1] + " more"),
        (9006, make_random_text("twice", 120)),
    ]
    contaminated_rows = [
        (400, f"{make_random_text(400, 50)} {make_random_text('item', 20)}")
    ]
    pii_rows = [(500, "Ask ann [at] example.org today")]
    rows = clean_rows + toxic_rows + duplicate_rows + contaminated_rows + pii_rows
    label_rows = [(n, int(n >= 200)) for n in range(0, 240, 2)]
    docs_df = documents(spark, rows)
    data_dir = write_inputs(
        spark, tmp_path, docs_df, label_rows, [(1, make_random_text("item", 20))]
    )

    stages = [stage for _, stage in corpus_pipeline.STAGES]
    for stage, expected_rows in zip(
        stages,
        [
            clean_rows + duplicate_rows + contaminated_rows + pii_rows,
            clean_rows + contaminated_rows + pii_rows,
            clean_rows + pii_rows,
        ],
    ):
        docs_df = persist_as_table(stage(spark, docs_df, data_dir), "stage")
        assert_rows_equal(docs_df, to_sorted_rows(documents(spark, expected_rows)))
    masked_rows = [*clean_rows, (500, "Ask [EMAIL] today")]
    docs_df = persist_as_table(stages[3](spark, docs_df, data_dir), "stage")
    assert docs_df.columns == documents(spark, []).columns
    assert_rows_equal(
        docs_df.filter("n_chars <=> length(text)").select("doc_id", "text"), masked_rows
    )
    mixed_rows = stages[4](spark, docs_df, data_dir).collect()
    assert {row[:2] for row in mixed_rows} < set(masked_rows)
    assert {row.mix_pass for row in mixed_rows} == {1, 2}


def test_handles_empty_input_tables(spark, tmp_path):
    assert_rows_equal(
        corpus_pipeline.run(
            spark, write_inputs(spark, tmp_path, documents(spark, []), [], [])
        ),
        [],
    )
