"""Stand-in sales generated from the product catalog: each job takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources import synthetic
from ledgerlens.sources.tables import read_product_catalog

SEED = 42
# Sizes of the generated tables.
DRAWS = 100_000
LINES, CUSTOMERS = 1_000_000, 100_000
END = "2025-01-01 00:00:00"


def weighted_product_draws(spark: SparkSession, data_dir: str, n: int = DRAWS, seed: int = SEED) -> DataFrame:
    """Products drawn with replacement in proportion to their market weight."""
    return synthetic.weighted_draws(spark, read_product_catalog(spark, data_dir), n, seed)


def generate_transactions(
    spark: SparkSession,
    data_dir: str,
    n: int = LINES,
    n_customers: int = CUSTOMERS,
    seed: int = SEED,
) -> DataFrame:
    """Reproducible stand-in sale lines drawn from the catalog."""
    catalog = read_product_catalog(spark, data_dir)
    return synthetic.generate_transactions(spark, catalog, n, n_customers, END, seed=seed)
