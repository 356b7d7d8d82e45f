"""Small hand-built sales tables used by several tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.products import line_measures
from ledgerlens.schemas import SALE_RECORDS

# Fifteen made-up sales covering every reachable segment, every ABC class and
# every growth-share quadrant, with values landing exactly on the 80%, 95%
# and 3% thresholds. The analysis date is 2024-12-31.
HAND_SALES = [
    ("TRX_00000", "CUST_0004", "2023-02-01", "PROD_004", 4, 20, 10),
    ("TRX_00001", "CUST_0003", "2023-03-01", "PROD_000", 4, 500, 300),
    ("TRX_00002", "CUST_0003", "2023-06-01", "PROD_001", 2, 300, 150),
    ("TRX_00003", "CUST_0001", "2023-07-01", "PROD_001", 3, 300, 150),
    ("TRX_00004", "CUST_0003", "2023-09-01", "PROD_003", 4, 50, 20),
    ("TRX_00005", "CUST_0001", "2023-11-01", "PROD_002", 4, 100, 80),
    ("TRX_00006", "CUST_0003", "2024-01-01", "PROD_002", 3, 100, 80),
    ("TRX_00007", "CUST_0000", "2024-02-01", "PROD_000", 2, 500, 300),
    ("TRX_00008", "CUST_0000", "2024-04-01", "PROD_001", 5, 300, 150),
    ("TRX_00009", "CUST_0002", "2024-05-01", "PROD_002", 3, 100, 80),
    ("TRX_00010", "CUST_0000", "2024-07-01", "PROD_002", 5, 100, 80),
    ("TRX_00011", "CUST_0000", "2024-09-01", "PROD_004", 5, 20, 10),
    ("TRX_00012", "CUST_0001", "2024-10-02", "PROD_004", 1, 20, 10),
    ("TRX_00013", "CUST_0002", "2024-12-01", "PROD_003", 2, 50, 20),
    ("TRX_00014", "CUST_0000", "2024-12-31", "PROD_000", 4, 500, 300),
]


def sales_frame(spark: SparkSession, rows) -> DataFrame:
    """Sale records from (id, customer, date, product, quantity, price, cost) tuples."""
    records = [
        (
            tid,
            cust,
            datetime.fromisoformat(day) if isinstance(day, str) else day,
            prod,
            qty,
            None if price is None else Decimal(price),
            None if cost is None else Decimal(cost),
            "A",
            None,
            None,
            None,
            datetime(2025, 1, 1),
        )
        for tid, cust, day, prod, qty, price, cost in rows
    ]
    df = spark.createDataFrame(records, SALE_RECORDS)
    return line_measures(df).select(*SALE_RECORDS.fieldNames())


def hand_sales(spark: SparkSession) -> DataFrame:
    return sales_frame(spark, HAND_SALES)


def metrics_frame(spark: SparkSession, values: dict[str, list]) -> DataFrame:
    """Customer metrics from equal-length value lists (missing metrics are 1)."""
    n = len(next(iter(values.values())))
    rows = []
    for i in range(n):
        rows.append(
            (
                f"C{i:03d}",
                int(values.get("recency", [1] * n)[i]),
                int(values.get("frequency", [1] * n)[i]),
                Decimal(str(values.get("monetary", [1] * n)[i])),
            )
        )
    return spark.createDataFrame(
        rows, "customer_id string, recency bigint, frequency bigint, monetary decimal(28,2)"
    ).withColumn("monetary", F.col("monetary").cast("decimal(28,2)"))
