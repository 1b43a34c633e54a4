"""Input table schemas and domain constants."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

GUEST = "Guest"
UNKNOWN_DESCRIPTION = "Unknown"
BAD_DEBT_DESCRIPTION = "Adjust Bad Debt"
HOME_MARKET = "United Kingdom"

PRICE_TYPE = DecimalType(12, 3)
MONEY_TYPE = DecimalType(38, 3)


def _make_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


INVOICE_LINES_SCHEMA = StructType(
    _make_fields(
        invoice=StringType(),
        stockcode=StringType(),
        description=StringType(),
        quantity=IntegerType(),
        invoice_date=TimestampNTZType(),
        price=PRICE_TYPE,
        customer_id=StringType(),
        country=StringType(),
    )
)
LINE_COLUMNS = tuple(INVOICE_LINES_SCHEMA.names)
FLAG_COLUMNS = (
    "is_return",
    "is_adjustment",
    "is_zero_price",
    "has_suspicious_description",
)

CLEAN_LINES_SCHEMA = StructType(
    INVOICE_LINES_SCHEMA.fields
    + [StructField(name, BooleanType()) for name in FLAG_COLUMNS]
)
LEDGER_EXPORT_SCHEMA = StructType(
    INVOICE_LINES_SCHEMA.fields
    + [StructField(name, StringType()) for name in FLAG_COLUMNS]
)

INVOICE_FILES_SCHEMA = StructType(
    _make_fields(
        file_id=LongType(),
        line_no=LongType(),
        delivered_at=TimestampNTZType(),
        raw_line=StringType(),
    )
)

SCORING_UPLOADS_SCHEMA = StructType(
    _make_fields(
        customer_id=StringType(),
        invoice_date=StringType(),
        invoice=StringType(),
        quantity=IntegerType(),
        price=PRICE_TYPE,
        description=StringType(),
    )
)

SCORE_LOG_SCHEMA = StructType(
    _make_fields(
        score_id=LongType(),
        model_name=StringType(),
        customer_id=StringType(),
        scored_at=TimestampNTZType(),
        churn_risk_score=DoubleType(),
        churn_label=IntegerType(),
    )
)

CATEGORY_KEYWORDS_SCHEMA = StructType(
    _make_fields(entry_no=LongType(), category=StringType(), keyword=StringType())
)

TREE_NODE_SCHEMA = StructType(
    _make_fields(
        node=IntegerType(),
        feature=StringType(),
        threshold=DoubleType(),
        left_node=IntegerType(),
        right_node=IntegerType(),
        leaf_value=DoubleType(),
        cover=LongType(),
    )
)
DEPLOYED_TREES_SCHEMA = StructType(
    _make_fields(tree_id=LongType(), nodes=ArrayType(TREE_NODE_SCHEMA))
)

DEPLOYED_TRAINING_ROWS_SCHEMA = StructType(
    _make_fields(
        row_id=LongType(),
        category_diversity_90d=DoubleType(),
        top_category_share_90d=DoubleType(),
        avg_items_per_order_90d=DoubleType(),
        avg_order_value_90d=DoubleType(),
        purchase_interval_mean=DoubleType(),
        purchase_interval_std=DoubleType(),
    )
)

INPUT_TABLE_SCHEMAS = {
    "invoice_lines": INVOICE_LINES_SCHEMA,
    "invoice_files": INVOICE_FILES_SCHEMA,
    "ledger_export": LEDGER_EXPORT_SCHEMA,
    "scoring_uploads": SCORING_UPLOADS_SCHEMA,
    "score_log": SCORE_LOG_SCHEMA,
    "category_keywords": CATEGORY_KEYWORDS_SCHEMA,
    "deployed_trees": DEPLOYED_TREES_SCHEMA,
    "deployed_training_rows": DEPLOYED_TRAINING_ROWS_SCHEMA,
}
