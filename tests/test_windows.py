"""Test that operators that split large groups across partitions match a single pass over each group."""

import random
from datetime import timedelta
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from ledgerlens.operators import history, ranking, timeline, visits
from ledgerlens.runtime import setting
from ledgerlens.schemas import INVOICE_LINES_SCHEMA
from tests.comparing import assert_rows_equal
from tests.made_up import START, make_df

pytestmark = pytest.mark.usefixtures("many_ranges")


def get_max_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture(params=[1, 24], ids=["days", "hours"])
def slots_per_day(spark, request):
    with setting(spark, history.SLOTS_PER_DAY_CONF, request.param):
        yield request.param


@pytest.mark.usefixtures("slots_per_day")
@pytest.mark.parametrize("days", [1, 3, 90])
def test_history_sums_match_per_customer_scan(spark, days):
    rng = random.Random(days)
    visit_counts = {"busy": 400, "some": 25, "two": 2, "one": 1}
    events = {
        (
            customer,
            START
            + timedelta(
                hours=3 * rng.randrange(30 * days), microseconds=rng.randrange(2)
            ),
        )
        for customer, count in visit_counts.items()
        for _ in range(count)
    }
    # Add two bursts exactly one window length apart so that visits leave the window within an hourly slot.
    events |= {
        ("busy", START + timedelta(day, minutes=rng.randrange(150)))
        for day in [0, days] * 40
    }
    rows = [(*event, rng.randint(-5, 20)) for event in sorted(events)]

    expected = []
    for customer in visit_counts:
        customer_rows = [row[1:] for row in rows if row[0] == customer]
        increase_flags = [
            (ts, int(i > 0 and amount > customer_rows[i - 1][1]))
            for i, (ts, amount) in enumerate(customer_rows)
        ]
        for i, (ts, _) in enumerate(customer_rows):
            expected.append(
                (
                    customer,
                    ts,
                    *(customer_rows[i - 1] if i else (None, None)),
                    customer_rows[i + 1][0] if i + 1 < len(customer_rows) else None,
                    sum(
                        amount
                        for event_ts, amount in customer_rows
                        if ts - timedelta(days) <= event_ts < ts
                    ),
                    sum(
                        flag
                        for event_ts, flag in increase_flags
                        if ts - timedelta(days) <= event_ts < ts
                    ),
                    sum(flag for event_ts, flag in increase_flags if event_ts <= ts),
                    sum(amount for _, amount in customer_rows),
                )
            )

    increase_expr = "if(amount > previous_amount, 1, 0)"
    visits_df = make_df(
        spark, rows, "customer_id string, invoice_date timestamp_ntz, amount long"
    )
    sums_df = history.with_history_sums(
        visits_df,
        carry=["amount"],
        trailing={"recent": "amount", "recent_rises": increase_expr},
        to_date={"rises": increase_expr},
        lifetime={"total": "amount"},
        trailing_days=days,
    )
    assert_rows_equal(sums_df.drop("amount", history.SLOT_COL), expected)


def test_skewed_customer_is_distributed_across_partitions(spark):
    timestamp_col = expr(
        "timestampadd(MINUTE, int(id) * 7, TIMESTAMP_NTZ '2023-01-01 00:00:00')"
    )
    visits_df = spark.range(40_000).withColumns(
        {"customer_id": lit("busy"), "invoice_date": timestamp_col}
    )
    adjacent_df = history.with_adjacent_visits(visits_df).filter(
        col(history.NEXT_TIME_COL) > history.previous_visit_column("invoice_date")
    )
    sums_df = history.with_history_sums(visits_df, trailing={"recent": "id"}).filter(
        col("recent") > 0
    )
    assert get_max_partition_fraction(adjacent_df) < 0.2
    assert get_max_partition_fraction(sums_df) < 0.2


def test_finer_slots_distribute_skewed_day_across_partitions(spark):
    timestamp_col = expr(
        "timestampadd(SECOND, int(id) * 2, TIMESTAMP_NTZ '2023-01-01 00:00:00')"
    )
    visits_df = spark.range(40_000).withColumns(
        {"customer_id": lit("busy"), "invoice_date": timestamp_col}
    )
    with setting(spark, history.SLOTS_PER_DAY_CONF, 288):
        assert (
            get_max_partition_fraction(
                history.with_history_sums(visits_df, trailing={"recent": "id"}).filter(
                    "recent > 0"
                )
            )
            < 0.2
        )


def test_skewed_invoice_lines_are_numbered_across_partitions(spark):
    lines = [
        ("I1", f"{n % 40:02}", "Mug", n, START, 1, "busy", "France")
        for n in range(2000)
    ]
    sequenced_df = timeline.with_line_sequence(
        make_df(spark, lines, INVOICE_LINES_SCHEMA)
    )
    expected = [(n + 1, n + 1, f"{n // 50:02}") for n in range(2000)]
    assert_rows_equal(
        sequenced_df.select("line_seq", "visit_line", "stockcode"), expected
    )
    assert get_max_partition_fraction(sequenced_df.filter(col("visit_line") > 0)) < 0.25


def test_large_visit_is_exploded_to_lines_in_chunks(spark):
    line_counts = {"one": 1, "exact": 20, "large": 1003}
    rows = [(customer, START, count) for customer, count in line_counts.items()]
    visits_df = make_df(
        spark, rows, "customer_id string, invoice_date timestamp_ntz, line_count long"
    )
    lines_df = visits.explode_visits_to_lines(visits_df, lines_per_chunk=10)
    expected = [
        (customer, n + 1)
        for customer, count in line_counts.items()
        for n in range(count)
    ]
    assert_rows_equal(lines_df.select("customer_id", "visit_line"), expected)
    assert get_max_partition_fraction(lines_df) < 0.75


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(2)
    amounts = {
        group: [rng.randint(-9, 9) for _ in range(n)]
        for group, n in {"large": 500, None: 90, "z": 1}.items()
    }
    rows = [
        (group, -position, amount)
        for group, values in amounts.items()
        for position, amount in enumerate(values)
    ]
    amounts_df = make_df(spark, rows, "grp string, place int, amount long")
    expected = [
        (group, -position, running_total, sum(values))
        for group, values in amounts.items()
        for position, running_total in enumerate(accumulate(values))
    ]
    totals_df = ranking.with_running_totals(
        amounts_df, ["grp"], [desc("place")], ["amount"]
    )
    assert_rows_equal(
        totals_df.select("grp", "place", "running_amount", "total_amount"), expected
    )


def test_asof_join_matches_across_range_partitions_and_distributes_tied_rows(spark):
    left_rows = [(n, "hot", 5) for n in range(900)] + [(-1, "hot", 0), (-2, "cold", 9)]
    right_rows = [("hot", 1, "z"), ("hot", 5, "a"), ("hot", 5, "b"), ("hot", 6, "c")]
    left_df = make_df(spark, left_rows, "n int, grp string, t int")
    right_df = make_df(spark, right_rows, "grp string, t int, v string")
    joined_df = ranking.asof_join(left_df, right_df, ["grp"], "t", "v")
    assert_rows_equal(
        joined_df.select("n", "v"),
        [(n, "b") for n in range(900)] + [(-1, None), (-2, None)],
    )
    assert get_max_partition_fraction(joined_df.dropna()) < 0.25


@pytest.mark.parametrize("fraction", [0, 0.5, 0.95, 1])
def test_exact_quantile_interpolates_like_numpy(spark, fraction):
    rng = random.Random(3)
    groups = {f"n{n}": [rng.random() for _ in range(n)] for n in (1, 2, 21, 400)}
    groups["ties"] = [rng.choice([0.1, 0.7]) for _ in range(100)]
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    quantiles_df = ranking.compute_exact_quantile(
        make_df(spark, rows, "grp string, value double"), "value", fraction, ["grp"]
    )
    assert_rows_equal(
        quantiles_df,
        [
            (group, float(np.quantile(values, fraction)))
            for group, values in groups.items()
        ],
    )
