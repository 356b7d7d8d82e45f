"""Data-quality checks and cleaning of the loaded sales table.

The table's promise used here: rows that share ``transaction_id`` and
``loaded_at`` are exact copies. Distinct rows are therefore distinct
(transaction_id, loaded_at) pairs, which lets one shuffle keyed by
transaction_id answer both "distinct rows" and "distinct IDs".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.schemas import SALE_RECORDS, TRANSACTIONS

_EXPECTED = "decimal(38,2)"


def validate_line_totals(tx: DataFrame) -> DataFrame:
    """Lines whose recorded totals disagree with quantity x price or cost, or
    whose margin is not amount minus cost; one row per failing field.

    A check runs only when all its operands are present.
    """
    checks = [
        ("total_amount", F.col("quantity") * F.col("unit_price"), ["quantity", "unit_price", "total_amount"]),
        ("total_cost", F.col("quantity") * F.col("unit_cost"), ["quantity", "unit_cost", "total_cost"]),
        ("margin", F.col("total_amount") - F.col("total_cost"), ["total_amount", "total_cost", "margin"]),
    ]
    entries = []
    for field, expected, operands in checks:
        present = F.lit(True)
        for c in operands:
            present = present & F.col(c).isNotNull()
        expected = expected.cast(_EXPECTED)
        failing = present & (F.col(field).cast(_EXPECTED) != expected)
        entries.append(
            F.when(
                failing,
                F.struct(
                    F.lit(field).alias("field"),
                    F.col(field).alias("recorded"),
                    expected.alias("expected"),
                ),
            )
        )
    failures = tx.select(
        "transaction_id", "loaded_at", F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("f")
    ).select("transaction_id", "loaded_at", "f.field", "f.recorded", "f.expected")
    return failures.dropDuplicates(["transaction_id", "loaded_at", "field"])


def quality_profile(tx: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """One-row health check: repeats, missing values, late loads, total mismatches."""
    late = F.col("loaded_at") > F.col("transaction_date") + F.make_dt_interval(F.lit(0), F.lit(late_after_hours))
    mismatch = F.coalesce(
        F.col("quantity").isNotNull()
        & (F.col("total_amount").cast(_EXPECTED) != (F.col("quantity") * F.col("unit_price")).cast(_EXPECTED)),
        F.lit(False),
    )
    counts = tx.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_rows"),
        F.count_if(F.col("quantity").isNull()).alias("null_quantity_rows"),
        F.count_if(F.col("unit_cost").isNull()).alias("null_cost_rows"),
        F.count_if(late).alias("late_rows"),
        F.count_if(mismatch).alias("amount_mismatch_rows"),
        F.min("transaction_date").alias("first_sale"),
        F.max("transaction_date").alias("last_sale"),
    )
    per_id = tx.groupBy("transaction_id").agg(F.count_distinct("loaded_at").alias("loads"))
    distinct = per_id.agg(
        F.coalesce(F.sum("loads"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_transaction_ids"),
    )
    # Two single aggregate rows side by side.
    return counts.crossJoin(distinct).select(
        "rows",
        "distinct_rows",
        "distinct_transaction_ids",
        "null_customer_rows",
        "null_quantity_rows",
        "null_cost_rows",
        "late_rows",
        "amount_mismatch_rows",
        "first_sale",
        "last_sale",
    )


def repeated_transaction_rows(tx: DataFrame) -> DataFrame:
    """Transaction IDs on two or more rows: copies, distinct loads, load span,
    and whether all copies agree on every column but loaded_at.

    Agreement is tested as min(row) == max(row) over the copies, which keeps
    the aggregation partial (map-side) instead of collecting the copies.
    """
    others = [c for c in TRANSACTIONS.fieldNames() if c != "transaction_id"]
    body = F.struct(*others)
    grouped = tx.repartition("transaction_id").groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("loaded_at").alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min(body).alias("__lo"),
        F.max(body).alias("__hi"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        "transaction_id",
        "copies",
        "loads",
        "first_loaded_at",
        "last_loaded_at",
        F.col("__lo").eqNullSafe(F.col("__hi")).alias("identical"),
    )


def distinct_transactions(tx: DataFrame) -> DataFrame:
    """One row per transaction ID: the copy loaded first, all columns unchanged."""
    others = [c for c in SALE_RECORDS.fieldNames() if c not in ("transaction_id", "loaded_at")]
    first = tx.repartition("transaction_id").groupBy("transaction_id").agg(F.min(F.struct("loaded_at", *others)).alias("__first"))
    return first.select("transaction_id", *[F.col(f"__first.{c}").alias(c) for c in others], F.col("__first.loaded_at").alias("loaded_at")).select(
        *SALE_RECORDS.fieldNames()
    )
