"""Behavioural features for churn models, computed over the 90 days before each visit.

Features come in two grains. Line-grain features cover every registered customer's lines and use the
full customer history for purchase intervals. Visit-grain features (`point_in_time_features`)
do not leak future data, which makes them the better choice for forecasting.
"""

from collections.abc import Iterable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    floor,
    lag,
    lit,
    struct,
    when,
    zeroifnull,
)

from ledgerlens.functions.dates import epoch_day, days, full_days_between
from ledgerlens.functions.numbers import (
    EPSILON,
    to_money,
    safe_divide,
    relative_change,
    sample_stddev,
)
from ledgerlens.operators.categories import CategoryDictionary
from ledgerlens.operators.cleaning import exclude_guests
from ledgerlens.operators.customers import latest_time
from ledgerlens.operators.history import (
    CUSTOMER_COL,
    TIME_COL,
    previous_visit_column,
    with_history_sums,
    with_adjacent_visits,
)
from ledgerlens.operators.quality import profile_columns
from ledgerlens.operators.visits import (
    CATEGORY_COL,
    LABEL_DAYS,
    LINE_KEY,
    VISIT_KEY,
    get_category_columns,
    compute_line_measures,
    explode_visits_to_lines,
    aggregate_by_visit,
    with_churn_labels,
)

WINDOW_DAYS = 90

CATEGORY_FEATURES = ("category_diversity_90d", "top_category_share_90d")
ORDER_FEATURES = ("avg_items_per_order_90d", "avg_order_value_90d")
TREND_FEATURES = ("spend_trend", "order_trend")
RETURN_FEATURES = ("return_ratio_90d", "return_qty_ratio_90d")
INTERVAL_FEATURES = ("purchase_interval_mean", "purchase_interval_std")
FEATURES = (
    *CATEGORY_FEATURES,
    *ORDER_FEATURES,
    *TREND_FEATURES,
    *RETURN_FEATURES,
    *INTERVAL_FEATURES,
)

# These are undefined on so many lines that zero imputation adds more noise than signal.
NOISY_FEATURES = (*TREND_FEATURES, *RETURN_FEATURES)


def select_features(
    features: Sequence[str] = FEATURES, drop: Iterable[str] = ()
) -> tuple[str, ...]:
    """Return the feature names not listed in ``drop``. Unknown names in ``drop`` are ignored."""
    dropped = set(drop)
    return tuple(name for name in features if name not in dropped)


LEAN_FEATURES = select_features(drop=NOISY_FEATURES)

# Count a visit's invoices, excluding one that continues from the previous visit.
_NEW_ORDER_COUNT_SQL = "invoice_count - if(first_invoice = previous_last_invoice, 1, 0)"
_GAP_DAYS_SQL = (
    "coalesce(bigint(extract(DAY FROM invoice_date - previous_invoice_date)), 0)"
)

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def _null_if_window_empty(metric: Column) -> Column:
    return when(col("recent_line_count") > 0, metric)


def _order_features() -> dict[str, Column]:
    orders = col("recent_orders")
    units = col("recent_units")
    spend = col("recent_spend")
    return {
        "orders_90d": _null_if_window_empty(orders),
        "units_90d": _null_if_window_empty(units),
        "spend_90d": _null_if_window_empty(to_money(spend)),
        "avg_items_per_order_90d": zeroifnull(safe_divide(units, orders)),
        "avg_order_value_90d": zeroifnull(safe_divide(spend, orders)),
    }


def _return_features() -> dict[str, Column]:
    return_qty_ratio = col("recent_returned_units") / (col("recent_units") + EPSILON)
    return {
        "return_ratio_90d": safe_divide(
            col("recent_return_lines"), col("recent_line_count")
        ),
        "return_qty_ratio_90d": _null_if_window_empty(return_qty_ratio),
    }


def _category_features(category_cols: Sequence[str]) -> dict[str, Column]:
    unit_cols = [f"recent_{name}" for name in category_cols]
    return {
        "category_diversity_90d": expr(
            " + ".join(f"double({name} > 0)" for name in unit_cols)
        ),
        "top_category_share_90d": expr(
            f"if(recent_units > 0, greatest(0, {', '.join(unit_cols)}) / recent_units, 0)"
        ),
    }


def _aggregate_category_features(
    category_units: DataFrame, group_keys: Sequence[Column | str]
) -> DataFrame:
    """Compute `_category_features` from long-format input, with one ``recent_units`` row per category."""
    units = col("recent_units")
    return category_units.groupBy(*group_keys).agg(
        count_if(units > 0).cast("double").alias("category_diversity_90d"),
        when(F.sum(units) > 0, safe_divide(F.max(units), F.sum(units)))
        .otherwise(0)
        .alias("top_category_share_90d"),
    )


def _compute_rolling_category_features(
    measures: DataFrame, window_days: int
) -> DataFrame:
    """Compute category features per visit for any number of categories, windowing by customer and category.

    A visit gets rows only for categories purchased in its own ``window_days`` time bucket or the previous one.
    """
    time_bucket = floor(epoch_day(TIME_COL) / window_days)
    purchases = measures.groupBy(*VISIT_KEY, CATEGORY_COL).agg(
        F.sum("units").alias("units")
    )
    active_categories = purchases.select(
        CUSTOMER_COL,
        CATEGORY_COL,
        explode(array(time_bucket, time_bucket + 1)).alias("span"),
    ).distinct()
    visit_categories = (
        purchases.select(*VISIT_KEY, time_bucket.alias("span"))
        .distinct()
        .join(active_categories, [CUSTOMER_COL, "span"])
    )
    category_units = (
        purchases.unionByName(visit_categories, allowMissingColumns=True)
        .groupBy(struct(CUSTOMER_COL, CATEGORY_COL).alias(CUSTOMER_COL), TIME_COL)
        .agg(zeroifnull(F.sum("units")).alias("units"))
    )
    rolling_units = with_history_sums(
        category_units, trailing={"recent_units": "units"}, trailing_days=window_days
    )
    return _aggregate_category_features(
        rolling_units, [col(CUSTOMER_COL)[CUSTOMER_COL].alias(CUSTOMER_COL), TIME_COL]
    )


def _gap_measures(event_count_sql: str) -> dict[str, str]:
    """Build SQL measures for purchase intervals. Each line or visit adds a gap, except the customer's first."""
    return {
        "gap_count": f"{event_count_sql} - if(previous_invoice_date IS NULL, 1, 0)",
        "gap_days": _GAP_DAYS_SQL,
        "gap_squares": f"{_GAP_DAYS_SQL} * {_GAP_DAYS_SQL}",
    }


def _interval_features() -> dict[str, Column]:
    gap_count = col("gap_count")
    gap_days = col("gap_days")
    return {
        "purchase_interval_mean": safe_divide(gap_days, gap_count),
        "purchase_interval_std": sample_stddev(gap_count, gap_days, col("gap_squares")),
    }


def compute_rolling_features(
    measures: DataFrame,
    window_days: int = WINDOW_DAYS,
    grain: Literal["line", "visit"] = "line",
) -> DataFrame:
    """Compute rolling totals and all non-trend features per visit from `compute_line_measures` output.

    At ``line`` grain, purchase intervals cover all of the customer's lines; at ``visit`` grain, they
    cover visits to date. Undefined values are null. Order and category features are included only if
    ``measures`` has the required columns. Select only the features you need so that Spark can prune
    the unused sums from every shuffle.
    """
    category_cols = get_category_columns(measures)
    sum_cols = [
        "line_count",
        "return_lines",
        "units",
        "spend",
        "returned_units",
        *category_cols,
    ]
    trailing = {f"recent_{name}": name for name in sum_cols}
    carry = []
    feature_exprs = _return_features() | _interval_features()
    if category_cols:
        feature_exprs |= _category_features(category_cols)
    if "invoice" in measures.columns:
        trailing["recent_orders"], carry = _NEW_ORDER_COUNT_SQL, ["last_invoice"]
        feature_exprs |= _order_features()

    gap_measures = _gap_measures({"line": "line_count", "visit": "1"}[grain])
    visit_sums = with_history_sums(
        aggregate_by_visit(measures),
        carry=carry,
        trailing=trailing,
        lifetime=gap_measures if grain == "line" else None,
        to_date=gap_measures if grain == "visit" else None,
        trailing_days=window_days,
    )
    if CATEGORY_COL in measures.columns:
        visit_sums = visit_sums.join(
            _compute_rolling_category_features(measures, window_days), list(VISIT_KEY)
        )
    return visit_sums.withColumns(feature_exprs)


def compute_last_visit_features(
    measures: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute `LEAN_FEATURES` at each customer's last visit, along with their total ``line_count``.

    Values match `compute_rolling_features`, but only the last window frame is aggregated. ``measures`` must
    include `CATEGORY_COL` and use dates without times, which limits each customer to one visit per day.
    """
    customer_window = Window.partitionBy(CUSTOMER_COL).orderBy(TIME_COL)
    last_time = F.max(TIME_COL).over(Window.partitionBy(CUSTOMER_COL))
    in_frame = (col(TIME_COL) < last_time) & (
        col(TIME_COL) >= last_time - days(window_days)
    )
    visits = aggregate_by_visit(measures).withColumns(
        {"in_frame": in_frame}
        | {
            f"previous_{name}": lag(name).over(customer_window)
            for name in (TIME_COL, "last_invoice")
        }
    )
    trailing = {f"recent_{name}": name for name in ("line_count", "units", "spend")} | {
        "recent_orders": _NEW_ORDER_COUNT_SQL
    }
    measure_exprs = {
        name: f"if(in_frame, {sql}, 0)" for name, sql in trailing.items()
    } | _gap_measures("line_count")
    totals = visits.groupBy(CUSTOMER_COL).agg(
        F.max(TIME_COL).alias(TIME_COL),
        F.sum("line_count").alias("line_count"),
        *(F.sum(expr(sql)).alias(name) for name, sql in measure_exprs.items()),
    )
    category_units = (
        measures.groupBy(*VISIT_KEY, CATEGORY_COL)
        .agg(F.sum("units").alias("units"))
        .withColumn("in_frame", in_frame)
        .groupBy(CUSTOMER_COL, CATEGORY_COL)
        .agg(F.sum(expr(measure_exprs["recent_units"])).alias("recent_units"))
    )
    customer_features = totals.withColumns(_order_features() | _interval_features())
    return customer_features.join(
        _aggregate_category_features(category_units, [CUSTOMER_COL]), CUSTOMER_COL
    )


def with_trends(visits: DataFrame) -> DataFrame:
    """Add the relative change in rolling spend and orders since the previous visit."""
    source_cols = dict(zip(TREND_FEATURES, ("spend_90d", "orders_90d"), strict=True))
    return with_adjacent_visits(visits, carry=list(source_cols.values())).withColumns(
        {
            trend: relative_change(col(source), previous_visit_column(source))
            for trend, source in source_cols.items()
        }
    )


def _line_trend_features(is_first_line: Column) -> dict[str, Column]:
    """Keep trends on a visit's first line. Later lines share its frame, so they get 0, or null if it is empty."""
    zero_trend = when(col("orders_90d").isNotNull(), 0.0)
    return {
        trend: when(is_first_line, col(trend)).otherwise(zero_trend)
        for trend in TREND_FEATURES
    }


def explode_features_to_lines(visits: DataFrame) -> DataFrame:
    """Explode `with_trends` output to one row per line, with trends relative to the previous line."""
    return explode_visits_to_lines(visits).withColumns(
        _line_trend_features(col("visit_line") == 1)
    )


def build_labelled_visit_features(
    ledger: DataFrame,
    dictionary: CategoryDictionary,
    window_days: int = WINDOW_DAYS,
    label_days: int = LABEL_DAYS,
) -> DataFrame:
    """Build line-grain features and labels, with one row per registered customer visit and nulls preserved."""
    visits = with_trends(
        compute_rolling_features(
            compute_line_measures(exclude_guests(ledger), dictionary), window_days
        )
    )
    return with_churn_labels(visits, label_days).select(
        *VISIT_KEY, "line_count", "orders_90d", *FEATURES, "churn_label"
    )


def _is_finite(feature: str) -> str:
    """Return a SQL predicate that is false for both infinities and for NaN, which Spark sorts above them."""
    return f"(abs({feature}) < double('infinity'))"


def feature_profile(visits: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Report each feature's range and its number of null and non-finite lines.

    Takes `build_labelled_visit_features` output. Each visit is represented by two weighted rows: one for
    its first line and one for the rest.
    """
    is_first_line = col("is_first_line")
    weighted_lines = (
        visits.withColumn("is_first_line", explode(lit([True, False])))
        .withColumns(
            _line_trend_features(is_first_line)
            | {"lines": when(is_first_line, 1).otherwise(col("line_count") - 1)}
        )
        .filter(col("lines") > 0)
    )
    metrics = {
        name: {
            "total_rows": "coalesce(sum(lines), 0)",
            "missing_rows": f"coalesce(sum(lines) FILTER (WHERE {name} IS NULL), 0)",
            "infinite_rows": f"coalesce(sum(lines) FILTER (WHERE NOT {_is_finite(name)}), 0)",
            "min_value": f"double(min({name}))",
            "max_value": f"double(max({name}))",
        }
        for name in columns
    }
    return profile_columns(weighted_lines, "feature_name", metrics)


def sanitize_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Replace null, NaN and infinite feature values with 0."""
    return df.withColumns(
        {name: expr(f"if({_is_finite(name)}, {name}, 0)") for name in features}
    )


def downcast_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Downcast doubles in ``columns`` to floats, and integers to the smallest type that fits."""
    dtypes = {name: data_type for name, data_type in df.dtypes if name in columns}
    target_types = {name: "float" for name in columns if dtypes[name] == "double"}
    if integer_cols := [name for name in columns if dtypes[name] in _INTEGER_BITS]:
        # The bitwise complement of a negative number needs exactly as many bits as the number itself.
        magnitudes = df.selectExpr(
            *(f"coalesce(max(greatest({name}, ~{name})), 0)" for name in integer_cols)
        ).first()
        for name, magnitude in zip(integer_cols, magnitudes, strict=True):
            target_types[name] = next(
                int_type
                for int_type, bits in _INTEGER_BITS.items()
                if magnitude.bit_length() < bits
            )
    return df.withColumns(
        {name: col(name).cast(data_type) for name, data_type in target_types.items()}
    )


def churn_feature_table(visits: DataFrame) -> DataFrame:
    """Build the per-line training table, zero-filled and downcast, from stored `build_labelled_visit_features` output."""
    lines = explode_features_to_lines(
        visits.withColumn("churn_label", col("churn_label").cast("tinyint"))
    )
    return downcast_numeric_columns(sanitize_features(lines), FEATURES).select(
        *LINE_KEY, *FEATURES, "churn_label"
    )


def point_in_time_features(
    ledger: DataFrame,
    dictionary: CategoryDictionary,
    window_days: int = WINDOW_DAYS,
    label_days: int = LABEL_DAYS,
) -> DataFrame:
    """Build one row per registered customer visit, with features that do not depend on later lines.

    The label depends on the next visit and is null until the data covers the full label horizon.
    """
    measures = compute_line_measures(exclude_guests(ledger), dictionary)
    visits = with_churn_labels(
        with_trends(compute_rolling_features(measures, window_days, grain="visit")),
        label_days,
    )
    outcome_known = full_days_between(col(TIME_COL), latest_time(ledger)) > label_days
    label = when(outcome_known, col("visit_churn_label"))
    return sanitize_features(visits).select(
        *VISIT_KEY, *FEATURES, label.alias("churn_label")
    )
