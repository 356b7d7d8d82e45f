"""Per-product sums, KPIs, rankings and catalog lookups.

Every product aggregate is one hash aggregation keyed by ``product_id`` with
map-side partial aggregation, so a best-selling product never gathers its
rows into one task. Top-k results are ``TakeOrderedAndProject``: each
partition keeps its own k best rows and only those are merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.distribution import running_sum
from ledgerlens.schemas import MONEY_SUM, MONEY_TOTAL, TRANSACTIONS


def _sum0(c: str, dtype) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


def line_measures(tx: DataFrame) -> DataFrame:
    """Amount = quantity x price, cost = quantity x unit cost, margin = amount - cost."""
    amount = (F.col("quantity") * F.col("unit_price")).cast("decimal(18,2)")
    cost = (F.col("quantity") * F.col("unit_cost")).cast("decimal(18,2)")
    return tx.withColumns(
        {"total_amount": amount, "total_cost": cost, "margin": (amount - cost).cast("decimal(18,2)")}
    )


def product_metrics(tx: DataFrame) -> DataFrame:
    """Per product: revenue, margin and units over all rows, NULLs skipped, 0 if none."""
    return tx.groupBy("product_id").agg(
        _sum0("total_amount", MONEY_SUM).alias("total_amount"),
        _sum0("margin", MONEY_SUM).alias("margin"),
        _sum0("quantity", "bigint").alias("quantity"),
    )


def rounded_unit_price(amount: Column, units: Column) -> Column:
    """amount / units rounded to cents with halves to even, exactly; NULL for 0 units.

    The quotient is formed in integer cents: quotient and remainder decide
    the rounding, so no decimal or binary rounding happens before it.
    """
    sign = F.when(units < 0, F.lit(-1)).otherwise(F.lit(1))
    cents = (amount * 100).cast("decimal(38,0)") * sign
    n = (units * sign).cast("decimal(38,0)")
    rem = F.pmod(cents, n)
    quot = ((cents - rem) / n).cast("decimal(38,0)")
    twice = rem * 2
    up = (twice > n) | ((twice == n) & (F.pmod(quot, F.lit(2)) == 1))
    rounded = quot + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return F.when(units == 0, F.lit(None).cast("double")).otherwise(rounded.cast("double") / F.lit(100.0))


def product_summary(tx: DataFrame) -> DataFrame:
    """Per product: units, revenue, number of sale lines and quantity-weighted average price."""
    sums = tx.groupBy("product_id").agg(
        _sum0("quantity", "bigint").alias("quantity"),
        _sum0("total_amount", MONEY_SUM).alias("total_amount"),
        F.count(F.lit(1)).alias("num_sales"),
    )
    return sums.withColumn("avg_price", rounded_unit_price(F.col("total_amount"), F.col("quantity")))


def product_kpis(summary: DataFrame) -> DataFrame:
    """One row: products sold, total units and total revenue."""
    return summary.agg(
        F.count(F.lit(1)).alias("products"),
        _sum0("quantity", "bigint").alias("units"),
        _sum0("total_amount", MONEY_TOTAL).alias("revenue"),
    )


def top_k(df: DataFrame, by: str, k: int = 10, key: str = "product_id", rank_col: str = "rank") -> DataFrame:
    """The k rows with the highest ``by``; ties go to the lower ``key``.

    Exactly k rows come back when there are at least k.
    """
    best = df.orderBy(F.desc(by), F.asc(key)).limit(k)
    # At most k rows.
    order = Window.orderBy(F.desc(by), F.asc(key))
    return best.withColumn(rank_col, F.row_number().over(order).cast("int"))


def top_products_by_revenue(summary: DataFrame, k: int = 10) -> DataFrame:
    return top_k(summary, "total_amount", k).select("rank", "product_id", "total_amount", "quantity")


def top_products_by_units(summary: DataFrame, k: int = 10) -> DataFrame:
    return top_k(summary, "quantity", k).select("rank", "product_id", "total_amount", "quantity")


def sorted_page(
    df: DataFrame,
    order: Sequence[Column],
    page: int = 0,
    size: int = 10,
    position_col: str = "position",
) -> DataFrame:
    """One page of ``df`` in the given total order; positions count from 1."""
    rows = df.orderBy(*order).offset(page * size).limit(size)
    # At most `size` rows.
    numbering = Window.orderBy(*order)
    return rows.withColumn(
        position_col, (F.row_number().over(numbering) + F.lit(page * size)).cast("long")
    )


def table_pages(df: DataFrame, columns: Sequence[str], key: str = "product_id", size: int = 10) -> DataFrame:
    """Every row of ``df`` once for each sort order a reader can choose: any of ``columns``, up or down.

    Adds sort_by, direction (asc or desc), position from 1 and page from 0.
    Equal values go by ``key`` ascending and NULLs come last, in both
    directions. Numbers are compared to the cent. All orders are numbered in
    one pass.
    """
    kinds, rising = dict(df.dtypes), F.col("direction") == "asc"
    number, text = F.lit(None).cast("decimal(38,2)"), F.lit(None).cast("string")
    for name in columns:
        if kinds[name] == "string":
            text = F.when(F.col("sort_by") == name, F.col(name)).otherwise(text)
        else:
            number = F.when(F.col("sort_by") == name, F.col(name).cast("decimal(38,2)")).otherwise(number)
    orders = F.array(*(F.struct(F.lit(name).alias("sort_by"), F.lit(way).alias("direction")) for name in columns for way in ("asc", "desc")))
    rows = df.withColumn("__order", F.explode(orders)).select("__order.*", *df.columns)
    rows = rows.withColumns({"__number": F.when(rising, number).otherwise(-number), "__up": F.when(rising, text), "__down": F.when(~rising, text)})
    order = [F.asc_nulls_last("__number"), F.asc_nulls_last("__up"), F.desc_nulls_last("__down"), F.asc(key)]
    placed = running_sum(rows, F.lit(1), order, by=["sort_by", "direction"], out="position")
    page = F.floor((F.col("position") - 1) / size)
    return placed.select("sort_by", "direction", F.col("position").cast("long"), page.cast("long").alias("page"), *df.columns)


def earliest_transactions(tx: DataFrame, n: int = 5) -> DataFrame:
    """The first n sale lines by date, then ID, then load time."""
    order = [F.asc("transaction_date"), F.asc("transaction_id"), F.asc("loaded_at")]
    first = tx.orderBy(*order).limit(n)
    numbering = Window.orderBy(*order)
    return first.withColumn("position", F.row_number().over(numbering).cast("int")).select(
        "position", *TRANSACTIONS.fieldNames()
    )


def unsold_products(catalog: DataFrame, tx: DataFrame) -> DataFrame:
    """Catalog products whose ID matches no sale line."""
    sold = tx.select("product_id").distinct()
    return catalog.join(sold, "product_id", "left_anti").select(
        "product_id", "product_name", "category", "unit_price", "listed_at"
    )


def enrich_with_catalog(tx: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach catalog list price, cost and category to every sale line.

    A many-to-one left join, so the row count is unchanged. A product missing
    from the catalog fails the job. The catalog side is left for the planner
    to broadcast when its measured size allows, and shuffled otherwise.
    """
    lookup = catalog.select(
        "product_id",
        F.col("unit_price").alias("list_price"),
        F.col("unit_cost").alias("catalog_cost"),
        F.col("category").alias("catalog_category"),
        F.lit(True).alias("__listed"),
    )
    missing = F.raise_error(F.concat(F.lit("product missing from the catalog: "), F.col("product_id"))).cast("boolean")
    # In a filter the check runs whichever columns are read.
    joined = tx.join(lookup, "product_id", "left").where(F.when(F.col("__listed").isNull(), missing).otherwise(True))
    return joined.select(
        *TRANSACTIONS.fieldNames(),
        F.col("list_price").cast("decimal(18,2)").alias("list_price"),
        "catalog_cost",
        "catalog_category",
    )
