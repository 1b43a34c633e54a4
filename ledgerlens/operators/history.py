"""Skew-resistant window functions over a customer's visits.

A wholesale buyer can account for a third of all rows, so a plain ``Window.partitionBy("customer_id")``
would leave one task with a third of the work. Instead, every window is computed in two stages:

* within each customer's time slot, which handles the interior visits of that slot;
* across a customer's *boundary* visits, the first and last of each slot, which takes at most two
  rows per slot regardless of the customer's volume.

A slot defaults to one day, or at most 86,400 visits at second precision. For finer timestamps, set
`SLOTS_PER_DAY_CONF` in the session, for example to 24. This affects partitioning but not results.

Rows move between stages by changing the window partition key, so the input is read once, with no
self-join or materialization. The input must have one row per ``customer_id`` and ``invoice_date``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr

CUSTOMER_COL = "customer_id"
TIME_COL = "invoice_date"
NEXT_TIME_COL = f"next_{TIME_COL}"
SLOT_COL = "time_slot"
SLOTS_PER_DAY_CONF = "spark.ledgerlens.slotsPerDay"

_WITHIN_SLOT_WINDOW = f"PARTITION BY {CUSTOMER_COL}, {SLOT_COL} ORDER BY {TIME_COL}"
# A customer's boundary visits share one window partition, while each interior visit gets its own.
_CROSS_SLOT_WINDOW = f"PARTITION BY {CUSTOMER_COL}, _inner_time ORDER BY {SLOT_COL}"
_HELPER_COLUMNS = ("_opens_slot", "_closes_slot", "_inner_time")


def previous_visit_column(name: str) -> Column:
    """Return the column holding the value of ``name`` at the customer's previous visit."""
    return col(f"previous_{name}")


def _with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def _get_slots_per_day(visits: DataFrame) -> int:
    return int(visits.sparkSession.conf.get(SLOTS_PER_DAY_CONF, "1"))


def _link_within_slots(visits: DataFrame, carry: Sequence[str]) -> DataFrame:
    if SLOT_COL not in visits.columns:
        epoch_minute = f"1440L * unix_date(date({TIME_COL})) + 60 * hour({TIME_COL}) + minute({TIME_COL})"
        visits = _with_sql_columns(
            visits,
            {
                SLOT_COL: f"floor(({epoch_minute}) * {_get_slots_per_day(visits)} / 1440)"
            },
        )
    lag_exprs = {
        f"previous_{name}": f"lag({name}) OVER ({_WITHIN_SLOT_WINDOW})"
        for name in (TIME_COL, *carry)
    }
    linked_visits = _with_sql_columns(
        visits,
        lag_exprs | {NEXT_TIME_COL: f"lead({TIME_COL}) OVER ({_WITHIN_SLOT_WINDOW})"},
    )
    is_first = f"previous_{TIME_COL} IS NULL"
    is_last = f"{NEXT_TIME_COL} IS NULL"
    return _with_sql_columns(
        linked_visits,
        {
            "_opens_slot": is_first,
            "_closes_slot": is_last,
            "_inner_time": f"if({is_first} OR {is_last}, NULL, {TIME_COL})",
        },
    )


def _link_across_slots(visits: DataFrame, carry: Sequence[str]) -> DataFrame:
    boundary_window = f"({_CROSS_SLOT_WINDOW}, {TIME_COL})"
    lag_exprs = {
        f"previous_{name}": f"if(_opens_slot, lag({name}) OVER {boundary_window}, previous_{name})"
        for name in (TIME_COL, *carry)
    }
    return _with_sql_columns(
        visits,
        lag_exprs
        | {
            NEXT_TIME_COL: f"if(_closes_slot, lead({TIME_COL}) OVER {boundary_window}, {NEXT_TIME_COL})"
        },
    )


def with_adjacent_visits(visits: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Add the time of the customer's next visit, and the time and ``carry`` columns of the previous one."""
    return _link_across_slots(_link_within_slots(visits, carry), carry).drop(
        *_HELPER_COLUMNS
    )


def _add_expiry_rows(visits: DataFrame, trailing_days: int) -> DataFrame:
    """Add a copy of each visit, flagged ``_is_expiry``, ``trailing_days`` later when it leaves the trailing frame.

    Boundary visits skip the copy if the customer has no visit in that later slot.
    """
    slot_offset = trailing_days * _get_slots_per_day(visits)
    expiry_slot_visits = f"count(*) OVER ({_CROSS_SLOT_WINDOW} RANGE BETWEEN {slot_offset} FOLLOWING AND {slot_offset} FOLLOWING)"
    expiry_flags = f"if(_inner_time IS NOT NULL OR {expiry_slot_visits} > 0, array(false, true), array(false))"
    exploded_df = _with_sql_columns(visits, {"_is_expiry": expiry_flags}).withColumn(
        "_is_expiry", explode("_is_expiry")
    )
    return _with_sql_columns(
        exploded_df,
        {
            SLOT_COL: f"if(_is_expiry, {SLOT_COL} + {slot_offset}, {SLOT_COL})",
            TIME_COL: f"if(_is_expiry, {TIME_COL} + INTERVAL {trailing_days} DAYS, {TIME_COL})",
        },
    )


def with_history_sums(
    visits: DataFrame,
    *,
    carry: Sequence[str] = (),
    trailing: Mapping[str, str] | None = None,
    to_date: Mapping[str, str] | None = None,
    lifetime: Mapping[str, str] | None = None,
    trailing_days: int = 90,
) -> DataFrame:
    """Add the `with_adjacent_visits` columns, plus the sum of each named measure over a frame of visits.

    ``trailing``
        From exactly ``trailing_days`` before the visit (inclusive) up to the visit (exclusive).
    ``to_date``
        All visits up to and including the current one.
    ``lifetime``
        All of the customer's visits, including later ones.

    A measure is a SQL expression that may reference the adjacent-visit columns. It must return a non-null
    exact numeric value; an empty frame sums to 0. The cost is linear in the number of visits, whereas a
    sliding frame would re-aggregate a high-volume customer's last 90 days at every visit.
    """
    trailing, to_date, lifetime = (
        dict(trailing or {}),
        dict(to_date or {}),
        dict(lifetime or {}),
    )
    measures = trailing | to_date | lifetime

    # Within slots: interior visits already have their lag and lead values, so sum them onto the last visit.
    running_window = f"({_WITHIN_SLOT_WINDOW} ROWS UNBOUNDED PRECEDING)"
    interior_totals = {
        f"_inner_{name}": f"sum(if(_inner_time IS NULL, 0, {measure})) OVER {running_window}"
        for name, measure in measures.items()
    }
    df = _with_sql_columns(_link_within_slots(visits, carry), interior_totals)

    # Across slots: store each frame's opening balance on the first visit of the slot.
    def prefix_sum_sql(name: str, frame_end: str) -> str:
        frame = (
            f"{_CROSS_SLOT_WINDOW} RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        )
        return f"coalesce(sum({name} + if(_closes_slot, _inner_{name}, 0)) OVER ({frame}), 0)"

    expiry_bound = f"{trailing_days * _get_slots_per_day(visits) + 1} PRECEDING"
    cross_slot_sums = (
        {
            name: f"{prefix_sum_sql(name, '1 PRECEDING')} - {prefix_sum_sql(name, expiry_bound)}"
            for name in trailing
        }
        | {name: prefix_sum_sql(name, "1 PRECEDING") for name in to_date}
        | {name: prefix_sum_sql(name, "UNBOUNDED FOLLOWING") for name in lifetime}
    )
    opening_balances = {
        f"_balance_{name}": f"if(_opens_slot, {sql}, 0)"
        for name, sql in cross_slot_sums.items()
    }
    df = _with_sql_columns(
        _with_sql_columns(_link_across_slots(df, carry), measures), opening_balances
    )

    # Within slots again: start from the opening balance, add each visit and subtract each expiry row.
    event_window = f"({_WITHIN_SLOT_WINDOW}, _is_expiry ROWS UNBOUNDED PRECEDING)"
    sum_exprs = (
        {
            name: f"sum(if(_is_expiry, -{name}, _balance_{name} + {name})) OVER {event_window} - {name}"
            for name in trailing
        }
        | {
            name: f"sum(if(_is_expiry, 0, _balance_{name} + {name})) OVER {event_window}"
            for name in to_date
        }
        | {
            name: f"sum(if(_is_expiry, 0, _balance_{name})) OVER {event_window}"
            for name in lifetime
        }
    )
    summed_df = _with_sql_columns(_add_expiry_rows(df, trailing_days), sum_exprs)
    return summed_df.filter("NOT _is_expiry").drop(
        "_is_expiry", *_HELPER_COLUMNS, *interior_totals, *opening_balances
    )
