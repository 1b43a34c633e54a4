"""Tests for the side output tables that jobs write for manual review."""

from ledgerlens.plans import features, monitoring, scoring
from ledgerlens.streaming import jobs
from tests.comparing import (
    assert_rows_equal,
    run_reference_sql,
    to_sorted_rows,
    run_sql,
)


def test_every_upload_is_either_used_or_quarantined_in_batch_and_stream(
    spark, odd_data, warehouse
):
    batch_warehouse = warehouse.section("batch")
    stream_warehouse = warehouse.section("stream")
    scoring.upload_features(spark, odd_data, batch_warehouse.root)
    jobs.stream_churn_scoring(spark, odd_data, stream_warehouse.root)

    quarantined_rows = to_sorted_rows(batch_warehouse.read("unusable_uploads"))
    all_uploads = run_sql("SELECT * FROM scoring_uploads", odd_data)
    assert (
        len(quarantined_rows) + run_reference_sql("usable_uploads", odd_data).num_rows
        == all_uploads.num_rows
    )
    assert {"bad invoice_date", "missing price", "not a registered customer"} <= {
        row[-1] for row in quarantined_rows
    }
    assert_rows_equal(stream_warehouse.read("unusable_uploads"), quarantined_rows)
    assert len(stream_warehouse.table("unusable_uploads").versions()) == 3


def test_risk_cutoffs_report_flagged_share_including_ties(spark, odd_data, warehouse):
    flags_pdf = monitoring.top_risk_flags(spark, odd_data, warehouse.root).toPandas()
    flagged_shares = flags_pdf.groupby(["model_name", "cutoff"]).at_risk.mean()
    assert_rows_equal(
        warehouse.read("risk_cutoffs"),
        [(*group_key, share) for group_key, share in flagged_shares.items()],
    )
