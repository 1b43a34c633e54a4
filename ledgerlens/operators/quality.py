"""Data quality profiles, audits and checks for invoice lines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    struct,
    when,
    xxhash64,
)

from ledgerlens.errors import DataQualityError
from ledgerlens.functions.flags import decode_flag, build_flag_rules
from ledgerlens.functions.numbers import line_value, to_money, safe_divide, sum_money
from ledgerlens.operators.cleaning import (
    DEFAULTS,
    LINE_ORDER,
    clean,
    fill_defaults,
    standardize,
    filter_valid_transactions,
)
from ledgerlens.operators.ranking import get_top_k, compute_value_ranks
from ledgerlens.runtime import (
    broadcast_if_small,
    deduplicate_with_counts,
    materialize,
    estimate_num_partitions,
)
from ledgerlens.schemas import FLAG_COLUMNS, LINE_COLUMNS, UNKNOWN_DESCRIPTION

HIGH_PRICE_THRESHOLD = 1000
BULK_QUANTITY_THRESHOLD = 1000


def profile_columns(
    df: DataFrame, key_col: str, metrics: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Evaluate the SQL aggregates in ``metrics`` in one pass, returning one row per column, named in ``key_col``."""

    def build_struct_sql(column: str) -> str:
        aggregates = ", ".join(
            f"{sql} AS {name}" for name, sql in metrics[column].items()
        )
        return f"struct({column!r} AS {key_col}, {aggregates})"

    return df.selectExpr(
        f"array({', '.join(map(build_struct_sql, metrics))}) AS subjects"
    ).select(inline("subjects"))


def profile_nulls(df: DataFrame) -> DataFrame:
    """Count null and non-null values in every column. Empty strings count as non-null."""
    metrics = {
        name: {
            "total_rows": "count(*)",
            "filled_rows": f"count(`{name}`)",
            "missing_rows": f"count(*) - count(`{name}`)",
        }
        for name in df.columns
    }
    return profile_columns(df, "column_name", metrics)


def build_null_fill_report(raw_lines: DataFrame) -> DataFrame:
    """Count nulls in every line column before and after filling defaults."""
    metrics = {
        name: {
            "missing_before": f"count_if(raw.{name} IS NULL)",
            "missing_after": f"count_if({name} IS NULL)",
        }
        for name in LINE_COLUMNS
    }
    return profile_columns(
        fill_defaults(raw_lines.withColumn("raw", struct(*LINE_COLUMNS))),
        "column_name",
        metrics,
    )


def build_duplicate_report(raw_lines: DataFrame) -> DataFrame:
    """Return lines that are duplicated after standardization, with their occurrence count in ``copies``."""
    deduplicated_lines = deduplicate_with_counts(
        raw_lines.select(*LINE_COLUMNS), LINE_ORDER, standardize
    )
    return deduplicated_lines.filter(col("copies") > 1)


def _incomplete_row_count_agg() -> Column:
    return count_if(greatest(*(isnull(name) for name in LINE_COLUMNS)))


def count_incomplete_lines(lines: DataFrame) -> DataFrame:
    """Return one row with ``incomplete_rows``, the number of lines containing a null."""
    return lines.agg(_incomplete_row_count_agg().alias("incomplete_rows"))


def build_cleaning_summary(
    raw_lines: DataFrame, clean_lines: DataFrame | None = None
) -> DataFrame:
    """Summarize cleaning in one row, counting missing values, removed duplicates and flagged lines.

    Pass ``clean_lines`` if they are already stored to avoid recomputing them.
    """
    raw_counts = {
        "raw_rows": F.count("*"),
        "missing_descriptions": count_if(isnull("description")),
        "missing_customers": count_if(isnull("customer_id")),
    }
    clean_counts = {
        "clean_rows": F.count("*"),
        "incomplete_rows": _incomplete_row_count_agg(),
        "nonpositive_quantities": count_if(col("quantity") <= 0),
        "negative_prices": count_if(col("price") < 0),
        "return_rows": count_if("is_return"),
        "adjustment_rows": count_if("is_adjustment"),
        "zero_price_rows": count_if("is_zero_price"),
        "suspicious_rows": count_if("has_suspicious_description"),
    }
    if clean_lines is None:
        clean_lines = clean(raw_lines)
    raw_summary = raw_lines.agg(
        *(count.alias(name) for name, count in raw_counts.items())
    )
    clean_summary = clean_lines.agg(
        *(count.alias(name) for name, count in clean_counts.items())
    )
    return raw_summary.unionByName(clean_summary, allowMissingColumns=True).agg(
        *(F.max(name).alias(name) for name in raw_counts),
        (F.max("raw_rows") - F.max("clean_rows")).alias("duplicates_removed"),
        *(F.max(name).alias(name) for name in clean_counts),
    )


def require_not_null(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise `DataQualityError` if any of ``columns`` contains a null."""
    null_counts = df.agg(
        *(count_if(isnull(name)).alias(name) for name in columns)
    ).first()
    violations = {name: count for name, count in null_counts.asDict().items() if count}
    if violations:
        raise DataQualityError(f"Missing values per column: {violations}")


def require_unique(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise `DataQualityError` if any rows are duplicates on ``columns``.

    Only an eight-byte hash of each row is shuffled. Full values are compared only for duplicate hashes.
    """
    hashed_df = df.withColumn("_hash", xxhash64(*columns))
    is_duplicate = col("count") > 1
    hashes = hashed_df.select("_hash").repartition(
        estimate_num_partitions(df.sparkSession, df.count()), "_hash"
    )
    duplicate_hashes = hashes.groupBy("_hash").count().filter(is_duplicate)
    if duplicate_hashes.isEmpty():
        return
    if (
        not hashed_df.join(duplicate_hashes, "_hash", "left_semi")
        .groupBy(*columns)
        .count()
        .filter(is_duplicate)
        .isEmpty()
    ):
        raise DataQualityError(f"Some rows are equal in {', '.join(columns)}.")


def require_clean(lines: DataFrame) -> None:
    """Raise `DataQualityError` if a description or customer is null, or if a line is duplicated."""
    require_not_null(lines, list(DEFAULTS))
    require_unique(lines, LINE_COLUMNS)


def audit_flags(ledger: DataFrame) -> DataFrame:
    """Count the lines where each flag is true, false, unparseable or inconsistent with its rule."""
    metrics = {
        name: {
            "true_lines": f"count_if({name})",
            "false_lines": f"count_if(NOT {name})",
            "undecoded_lines": f"count_if({name} IS NULL)",
            "contradicted_lines": f"count_if({name} != {name}_by_rule)",
        }
        for name in FLAG_COLUMNS
    }
    expected_flags = {
        f"{name}_by_rule": rule for name, rule in build_flag_rules().items()
    }
    return profile_columns(ledger.withColumns(expected_flags), "flag_name", metrics)


def find_invalid_flags(exported_lines: DataFrame) -> DataFrame:
    """Return lines with unparseable or inconsistent flags, keeping raw values and listing the affected flags."""
    rules = build_flag_rules()
    decoded = {name: decode_flag(col(name)) for name in FLAG_COLUMNS}
    violations = {
        "undecoded_flags": [
            when(decoded[name].isNull(), name) for name in FLAG_COLUMNS
        ],
        "contradicted_flags": [
            when(decoded[name] != rules[name], name) for name in FLAG_COLUMNS
        ],
    }
    has_invalid_flag = greatest(
        *(~decoded[name].eqNullSafe(rules[name]) for name in FLAG_COLUMNS)
    )
    return exported_lines.filter(has_invalid_flag).withColumns(
        {
            violation: array_compact(array(*flag_names))
            for violation, flag_names in violations.items()
        }
    )


def count_non_positive_values(lines: DataFrame) -> DataFrame:
    """Count negative and zero quantities and prices, based on values rather than flags."""
    quantity = col("quantity")
    price = col("price")
    sign_classes = lines.filter((quantity <= 0) | (price <= 0)).select(
        when(quantity < 0, "Negative (Return)")
        .when(quantity == 0, "Zero (Invalid)")
        .alias("quantity"),
        when(price < 0, "Negative").when(price == 0, "Zero").alias("price"),
    )
    return (
        sign_classes.unpivot([], ["quantity", "price"], "column_name", "sign_class")
        .dropna(subset="sign_class")
        .groupBy("column_name", "sign_class")
        .agg(F.count("*").alias("line_count"))
        .withColumn(
            "nonpositive_lines",
            F.sum("line_count").over(Window.partitionBy("column_name")),
        )
    )


def bad_debt_summary(ledger: DataFrame) -> DataFrame:
    """Sum written-off debt per customer and stock code, net of reversals."""
    return (
        ledger.filter("is_adjustment")
        .groupBy("customer_id", "stockcode")
        .agg(
            F.count("*").alias("line_count"),
            F.abs(sum_money(line_value())).alias("bad_debt_value"),
        )
    )


def zero_price_descriptions(lines: DataFrame) -> DataFrame:
    """Return the count and share of zero-price lines for each description."""
    zero_price_lines = lines.filter(col("price") == 0)
    zero_price_count = zero_price_lines.agg(F.count("*")).scalar()
    return (
        zero_price_lines.groupBy("description")
        .agg(F.count("*").alias("line_count"))
        .withColumn("line_share", safe_divide(col("line_count"), zero_price_count))
    )


def audit_suspicious_descriptions(ledger: DataFrame) -> DataFrame:
    """Aggregate line counts, net units and net value for each suspicious or unknown description."""
    return (
        ledger.filter(
            col("has_suspicious_description")
            | (col("description") == UNKNOWN_DESCRIPTION)
        )
        .groupBy("description")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("net_units"),
            sum_money(line_value()).alias("net_value"),
            count_if("is_return").alias("return_lines"),
            count_if("is_zero_price").alias("zero_price_lines"),
        )
    )


def build_irregularity_rules(
    high_price: int = HIGH_PRICE_THRESHOLD, bulk_quantity: int = BULK_QUANTITY_THRESHOLD
) -> dict[str, Column]:
    """Return the predicates that flag a line for review, keyed by rule name."""
    is_purchase = ~col("is_return")
    return {
        "high_price": (col("price") > high_price) & is_purchase & ~col("is_zero_price"),
        "bulk_quantity": (col("quantity") > bulk_quantity) & is_purchase,
        "bad_debt": col("is_adjustment"),
        "suspicious_description": col("has_suspicious_description"),
    }


def build_irregular_order_alerts(ledger: DataFrame) -> DataFrame:
    """Emit one alert per line and matching rule from `build_irregularity_rules`. Supports streaming input."""
    alert_types = array(
        *(when(rule, name) for name, rule in build_irregularity_rules().items())
    )
    return ledger.select(
        explode(array_compact(alert_types)).alias("alert_type"),
        *LINE_COLUMNS,
        to_money(line_value()).alias("total_value"),
    )


def _get_top_k_lines(
    lines: DataFrame, sort_col: str, k: int, extra_cols: Sequence[str]
) -> DataFrame:
    base_cols = ["invoice", "stockcode", "description", "quantity", "price"]
    projected_lines = lines.select(
        *base_cols, to_money(line_value()).alias("total_value"), *extra_cols
    )
    return get_top_k(
        projected_lines,
        [
            desc(sort_col),
            *(name for name in [*base_cols, *extra_cols] if name != sort_col),
        ],
        k,
    )


def high_price_lines(
    ledger: DataFrame, above: int = HIGH_PRICE_THRESHOLD, k: int = 20
) -> DataFrame:
    """Return the top ``k`` purchases by unit price, among those with a price greater than ``above``."""
    candidates = ledger.filter(build_irregularity_rules(high_price=above)["high_price"])
    return _get_top_k_lines(
        candidates, "price", k, ["customer_id", "country", "invoice_date"]
    )


def bulk_quantity_lines(
    ledger: DataFrame, above: int = BULK_QUANTITY_THRESHOLD, k: int = 20
) -> DataFrame:
    """Return the top ``k`` purchases by quantity, among those with a quantity greater than ``above``."""
    candidates = ledger.filter(
        build_irregularity_rules(bulk_quantity=above)["bulk_quantity"]
    )
    return _get_top_k_lines(candidates, "quantity", k, ["customer_id"])


def compute_stockcode_price_spread(ledger: DataFrame) -> DataFrame:
    """Return stock codes sold at more than one price, with their price range and distinct description count."""
    # Pre-aggregate the lines, since two distinct counts would triple every row before the shuffle.
    price_variants = (
        filter_valid_transactions(ledger)
        .groupBy("stockcode", "description", "price")
        .agg(F.count("*").alias("line_count"), F.sum("quantity").alias("quantity"))
    )
    return (
        price_variants.groupBy("stockcode")
        .agg(
            F.sum("line_count").alias("line_count"),
            count_distinct("price").alias("price_count"),
            count_distinct("description").alias("description_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            sum_money(line_value()).alias("revenue"),
        )
        .filter(col("price_count") > 1)
    )


def find_price_outliers(
    ledger: DataFrame, factor: int = 10, min_lines: int = 10
) -> DataFrame:
    """Find sales priced at least ``factor`` times above or below their stock code's median, e.g. decimal point errors.

    Uses the lower median of sales with a positive price, and requires ``min_lines`` such sales per stock code.
    """
    sales = filter_valid_transactions(ledger).filter(col("price") > 0)
    line_count = col("total_rows")
    price = col("price")
    median_price = col("usual_price")
    medians = (
        compute_value_ranks(sales, "price", by=["stockcode"])
        .filter(
            (line_count >= min_lines)
            & (2 * col("rows_below") < line_count)
            & (line_count <= 2 * col("rows_up_to"))
        )
        .select("stockcode", price.alias("usual_price"))
    )
    return (
        sales.join(broadcast_if_small(materialize(medians)), "stockcode")
        .filter((price >= median_price * factor) | (price * factor <= median_price))
        .select(
            *LINE_COLUMNS,
            median_price,
            safe_divide(price, median_price).alias("price_ratio"),
        )
    )
