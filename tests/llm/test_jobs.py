"""Test the jobs on sample data against reference SQL, ground-truth labels and page markup."""

import html
import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from ledgerlens.llm import jobs
from ledgerlens.llm.__main__ import main
from ledgerlens.llm.definitions import load_sql_definitions
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.llm.made_up import run_reference_sql_on_tables, documents, make_random_text


def table(data_dir: str, name: str):
    return pq.read_table(f"{data_dir}/{name}.parquet")


@pytest.mark.parametrize("name", sorted(load_sql_definitions()))
def test_job_matches_reference_sql(spark, medium_data, name):
    tables = {
        table_name: table(medium_data, table_name)
        for table_name in ("documents", "benchmark", "pages")
    }
    assert_rows_equal(
        getattr(jobs, name)(spark, medium_data),
        run_reference_sql_on_tables(name, **tables),
    )


def test_detects_toxicity_in_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_pdf = jobs.toxicity_scores(spark, data_dir).where("held_out").toPandas()
    scores_pdf = scores_pdf.merge(table(data_dir, "labels").to_pandas())
    assert scores_pdf[scores_pdf.toxic == 1].predicted.mean() >= 0.9
    assert scores_pdf[scores_pdf.toxic == 0].predicted.mean() <= 0.005


def test_line_rules_agree_with_quality_labels(spark, medium_data):
    quality_pdf = (
        jobs.line_quality(spark, medium_data).where("NOT base_failed").toPandas()
    )
    quality_pdf = quality_pdf.merge(table(medium_data, "labels").to_pandas())
    assert (quality_pdf.kept == quality_pdf.quality).mean() >= 0.99


def test_gru_outperforms_unigram_baseline_on_held_out_documents(spark, medium_data):
    held_out_pdf = (
        jobs.language_model_scores(spark, medium_data).where("held_out").toPandas()
    )
    assert held_out_pdf.score.sum() > 0.95 * held_out_pdf.base_score.sum()


def test_main_text_matches_article_element_of_sample_pages(spark, medium_data):
    def extract_article_text(page_html: str) -> str:
        article_html = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    pages = to_sorted_rows(table(medium_data, "pages"))
    expected = [
        (
            page_id,
            url,
            extract_article_text(page_html),
            len(extract_article_text(page_html)),
        )
        for page_id, url, page_html in pages
    ]
    assert_rows_equal(jobs.page_main_text(spark, medium_data), expected)


def test_cli_writes_span_and_passage_digests(spark, tmp_path, warehouse):
    # The addresses are synthetic test data.
    pii_text = "é 10.0.0.1@example.org or ann [at] example.org"
    passage = make_random_text(1, 100)
    docs_df = documents(spark, [(1, pii_text), (2, f"a{passage}b{passage}")])
    pq.write_table(docs_df.toArrow(), tmp_path / "documents.parquet")
    for job in ("personal_data_spans", "repeated_passage_removal"):
        main([job, str(tmp_path), warehouse.root])

    def compute_digest(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    unobfuscated_spans = "email:2:22,ip:2:10"
    expected_spans = [
        (
            1,
            1,
            1,
            0,
            0,
            compute_digest(unobfuscated_spans),
            f"{unobfuscated_spans},email:26:46",
        ),
        (2, 0, 0, 0, 0, compute_digest(""), ""),
    ]
    assert_rows_equal(warehouse.read("personal_data_spans"), expected_spans)
    expected_passages = [
        (1, 47, 0, 0, compute_digest(pii_text)),
        (2, 2 * len(passage) + 2, 2 * len(passage), 2, compute_digest("ab")),
    ]
    assert_rows_equal(warehouse.read("repeated_passage_removal"), expected_passages)
