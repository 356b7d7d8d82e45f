"""Data-quality jobs over the loaded sales table: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import quality
from ledgerlens.sources.tables import read_sale_records


def validate_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_line_totals(read_sale_records(spark, data_dir))


def transactions_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_profile(read_sale_records(spark, data_dir))


def repeated_transaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_transaction_rows(read_sale_records(spark, data_dir))


def distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distinct_transactions(read_sale_records(spark, data_dir))


# DuckDB statements of what the jobs above return, over views named after the
# tables; tests compare each job with its statement.

VALIDATE_LINE_TOTALS_SQL = """
SELECT DISTINCT transaction_id, loaded_at, field, recorded, expected FROM (
    SELECT transaction_id, loaded_at, 'total_amount' AS field, total_amount AS recorded,
           CAST(quantity * unit_price AS DECIMAL(38,2)) AS expected
    FROM sale_records
    WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND total_amount IS NOT NULL
      AND total_amount <> quantity * unit_price
    UNION ALL
    SELECT transaction_id, loaded_at, 'total_cost', total_cost, CAST(quantity * unit_cost AS DECIMAL(38,2))
    FROM sale_records
    WHERE quantity IS NOT NULL AND unit_cost IS NOT NULL AND total_cost IS NOT NULL
      AND total_cost <> quantity * unit_cost
    UNION ALL
    SELECT transaction_id, loaded_at, 'margin', margin, CAST(total_amount - total_cost AS DECIMAL(38,2))
    FROM sale_records
    WHERE total_amount IS NOT NULL AND total_cost IS NOT NULL AND margin IS NOT NULL
      AND margin <> total_amount - total_cost
)
"""

TRANSACTIONS_QUALITY_PROFILE_SQL = """
SELECT count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sale_records)) AS distinct_rows,
       count(DISTINCT transaction_id) AS distinct_transaction_ids,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_rows,
       count(*) FILTER (WHERE quantity IS NULL) AS null_quantity_rows,
       count(*) FILTER (WHERE unit_cost IS NULL) AS null_cost_rows,
       count(*) FILTER (WHERE loaded_at > transaction_date + INTERVAL 24 HOUR) AS late_rows,
       count(*) FILTER (WHERE quantity IS NOT NULL AND total_amount <> quantity * unit_price) AS amount_mismatch_rows,
       min(transaction_date) AS first_sale,
       max(transaction_date) AS last_sale
FROM sale_records
"""

REPEATED_TRANSACTION_ROWS_SQL = """
SELECT transaction_id, count(*) AS copies, count(DISTINCT loaded_at) AS loads,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT (customer_id, transaction_date, product_id, quantity, unit_price, unit_cost,
                       category, total_amount, total_cost, margin)) = 1 AS identical
FROM sale_records
GROUP BY transaction_id
HAVING count(*) >= 2
"""

DISTINCT_TRANSACTIONS_SQL = """
SELECT * FROM sale_records
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at) = 1
"""
