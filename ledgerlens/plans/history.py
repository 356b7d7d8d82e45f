"""Segment trends over time: each job takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import history
from ledgerlens.sources.tables import read_sale_records

# The year end customers migrate from.
MIGRATION_FROM = "2023-12-31 23:59:59.999999"
# Rows loaded by this instant are what was known before late loads arrived.
LOAD_CUTOFF = "2025-01-01 00:00:00"
# Month ends covered by the monthly trend.
FIRST_MONTH, LAST_MONTH = "2023-01", "2024-12"


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.segment_migration(read_sale_records(spark, data_dir), MIGRATION_FROM)


def late_row_segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.late_row_segment_changes(read_sale_records(spark, data_dir), LOAD_CUTOFF)


def monthly_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.monthly_segment_counts(read_sale_records(spark, data_dir), FIRST_MONTH, LAST_MONTH)
