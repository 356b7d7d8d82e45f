"""Declared schemas of the tables the library reads and writes.

Every read goes through one of these, so a file whose columns drift from
the expected types fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)
MONEY_TOTAL = DecimalType(38, 2)

# Columns of a sales CSV file, in header order.
SALES_CSV_COLUMNS = [
    "transaction_id",
    "customer_id",
    "transaction_date",
    "product_id",
    "quantity",
    "unit_price",
    "unit_cost",
    "category",
    "total_amount",
    "total_cost",
    "margin",
]

MONEY_COLUMNS = ["unit_price", "unit_cost", "total_amount", "total_cost", "margin"]

TRANSACTIONS = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("transaction_date", TimestampNTZType()),
        StructField("product_id", StringType()),
        StructField("quantity", LongType()),
        StructField("unit_price", MONEY),
        StructField("unit_cost", MONEY),
        StructField("category", StringType()),
        StructField("total_amount", MONEY),
        StructField("total_cost", MONEY),
        StructField("margin", MONEY),
    ]
)

SALE_RECORDS = StructType(
    TRANSACTIONS.fields + [StructField("loaded_at", TimestampNTZType())]
)

PRODUCT_CATALOG = StructType(
    [
        StructField("product_id", StringType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("unit_price", MONEY),
        StructField("unit_cost", MONEY),
        StructField("market_weight", DoubleType()),
        StructField("listed_at", TimestampNTZType()),
    ]
)

GROWTH_ESTIMATES = StructType(
    [
        StructField("product_id", StringType()),
        StructField("period", StringType()),
        StructField("growth_rate", DoubleType()),
        StructField("source", StringType()),
        StructField("reported_at", TimestampNTZType()),
    ]
)

ESTIMATE_PERIODS = StructType(
    [
        StructField("product_id", StringType()),
        StructField("period_start", TimestampNTZType()),
        StructField("period_end", TimestampNTZType()),
    ]
)

TRANSACTION_FEED = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

SCORED_CUSTOMERS = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("recency", LongType()),
        StructField("frequency", LongType()),
        StructField("monetary", MONEY_SUM),
        StructField("r_score", IntegerType()),
        StructField("f_score", IntegerType()),
        StructField("m_score", IntegerType()),
        StructField("rfm_code", StringType()),
        StructField("segment", StringType()),
    ]
)

# Headers of the scored-customers CSV as the report reads it, mapped to our
# column names.
SCORES_CSV_HEADERS = {
    "customer_id": "customer_id",
    "recency": "recency",
    "frequency": "frequency",
    "monetary": "monetary",
    "R": "r_score",
    "F": "f_score",
    "M": "m_score",
    "RFM_Score": "rfm_code",
    "Segmento": "segment",
}

SCORES_CSV = StructType(
    [
        StructField(header, field.dataType)
        for header, field in zip(SCORES_CSV_HEADERS, SCORED_CUSTOMERS.fields)
    ]
)
