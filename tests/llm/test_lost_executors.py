"""Test that jobs with shuffles return the same rows despite repeated shuffle file loss."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from ledgerlens.llm import jobs
from ledgerlens.llm.batches import persist_as_table
from tests.comparing import assert_rows_equal, to_sorted_rows


@contextmanager
def losing_workers(spark: SparkSession, stages_apart: int = 5) -> Iterator[list[int]]:
    """Simulate losing the worker with all shuffle files every few stages. Yield the active stage ID at each failure."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    failure_stage_ids = []
    scheduler = sc._jsc.sc().dagScheduler()
    host = spark.conf.get("spark.driver.host")

    def inject_failures() -> None:
        while not stop_event.wait(0.01):
            active_stage_ids = sc.statusTracker().getActiveStageIds()
            if active_stage_ids and (
                not failure_stage_ids
                or max(active_stage_ids) >= failure_stage_ids[-1] + stages_apart
            ):
                scheduler.workerRemoved("worker", host, "lost for the test")
                failure_stage_ids.append(max(active_stage_ids))

    injector_thread = threading.Thread(target=inject_failures)
    injector_thread.start()
    try:
        yield failure_stage_ids
    finally:
        stop_event.set()
        injector_thread.join()


@pytest.mark.parametrize(
    "job",
    [
        jobs.toxicity_scores,
        jobs.near_duplicate_components,
        jobs.repeated_passage_removal,
        jobs.web_archive_round_trip,
        jobs.source_mix,
        jobs.language_model_scores,
    ],
)
def test_shuffle_file_loss_does_not_change_output(spark, small_data, job):
    with losing_workers(spark) as failure_stage_ids:
        recovered_df = persist_as_table(job(spark, small_data), "survived")
    assert len(failure_stage_ids) > 1
    assert_rows_equal(recovered_df, to_sorted_rows(job(spark, small_data)))
