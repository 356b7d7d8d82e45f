"""Headed CSV files of sales and of scored customers.

Writers keep every value through a round trip: times carry all six
fractional digits, NULL is an empty field, and text keeps its leading and
trailing spaces (Spark's CSV writer trims them unless told not to).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schemas import (
    SALES_CSV_COLUMNS,
    SCORED_CUSTOMERS,
    SCORES_CSV,
    SCORES_CSV_HEADERS,
    TRANSACTIONS,
)

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_WRITE_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}

_READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}


def write_transactions_csv(tx: DataFrame, path: str) -> None:
    """Write sale lines as headed CSV ordered by transaction_date, then ID, across files.

    The sort is a range-partitioned shuffle, so part files hold consecutive
    date ranges and no single task sorts the whole table.
    """
    tx.select(*SALES_CSV_COLUMNS).orderBy("transaction_date", "transaction_id").write.options(**_WRITE_OPTIONS).csv(path)


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed sales CSV with the declared schema.

    Times may be written with or without seconds' fractions, or as a bare
    date; all of them parse.
    """
    return spark.read.options(**_READ_OPTIONS).schema(TRANSACTIONS).csv(path)


def write_scores_csv(scored: DataFrame, path: str) -> None:
    """Write scored customers with the report's headers (R, F, M, RFM_Score, Segmento), key first."""
    renamed = scored.select(*[F.col(ours).alias(header) for header, ours in SCORES_CSV_HEADERS.items()])
    renamed.write.options(**_WRITE_OPTIONS).csv(path)


def read_scores_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read scored customers back, keeping the code as text, and use our column names."""
    raw = spark.read.options(**_READ_OPTIONS).schema(SCORES_CSV).csv(path)
    return raw.select(
        *[F.col(header).cast(SCORED_CUSTOMERS[ours].dataType).alias(ours) for header, ours in SCORES_CSV_HEADERS.items()]
    )
