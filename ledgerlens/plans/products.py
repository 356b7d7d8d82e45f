"""Product jobs over a folder of sales tables: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import portfolio, products
from ledgerlens.plans.sql_parts import (
    ABC_CTE,
    BCG_CTE,
    GROWTH_EXPR,
    PORTFOLIO_CTE,
    PRODUCTS_CTE,
    SUMMARY_CTE,
    bcg_cte,
)
from ledgerlens.sources.tables import (
    read_estimate_periods,
    read_growth_estimates,
    read_product_catalog,
    read_sale_records,
)

# The page of the product table a paged widget asks for (counting from 0).
PAGE, PAGE_SIZE = 3, 10
PREVIEW_ROWS = 5


def _period_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.product_period_metrics(read_sale_records(spark, data_dir))


def product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_metrics(read_sale_records(spark, data_dir))


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_summary(read_sale_records(spark, data_dir))


def product_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_kpis(products.product_summary(read_sale_records(spark, data_dir)))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_products_by_revenue(products.product_summary(read_sale_records(spark, data_dir)))


def top_products_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_products_by_units(products.product_summary(read_sale_records(spark, data_dir)))


def sorted_product_page(spark: SparkSession, data_dir: str, page: int = PAGE, size: int = PAGE_SIZE) -> DataFrame:
    summary = products.product_summary(read_sale_records(spark, data_dir))
    order = [F.desc("total_amount"), F.asc("product_id")]
    return products.sorted_page(summary, order, page, size).select(
        "position", "product_id", "quantity", "total_amount", "num_sales", "avg_price"
    )


def product_table_pages(spark: SparkSession, data_dir: str, size: int = PAGE_SIZE) -> DataFrame:
    """All pages of the product table in all ten orders that a reader can choose."""
    summary = products.product_summary(read_sale_records(spark, data_dir))
    return products.table_pages(summary, summary.columns, size=size)


def earliest_transactions(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    return products.earliest_transactions(read_sale_records(spark, data_dir), n)


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.unsold_products(read_product_catalog(spark, data_dir), read_sale_records(spark, data_dir))


def enrich_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.enrich_with_catalog(read_sale_records(spark, data_dir), read_product_catalog(spark, data_dir))


def abc_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = products.product_metrics(read_sale_records(spark, data_dir))
    return portfolio.abc_classify(metrics).select(*portfolio.ABC_COLUMNS)


def approx_abc_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pareto classes whose running share may be 0.1 percentage points off, for catalogs too large to sort."""
    metrics = products.product_metrics(read_sale_records(spark, data_dir))
    return portfolio.approx_abc_classify(metrics).select(*portfolio.ABC_COLUMNS)


def abc_revenue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = products.product_metrics(read_sale_records(spark, data_dir))
    return portfolio.abc_revenue_mix(portfolio.abc_classify(metrics))


def category_revenue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each catalog category (trimmed, upper-cased) sells; products that the catalog lacks share a null one."""
    metrics = products.product_metrics(read_sale_records(spark, data_dir))
    categories = read_product_catalog(spark, data_dir).select("product_id", F.upper(F.trim("category")).alias("category"))
    return portfolio.category_revenue_mix(metrics.join(categories, "product_id", "left"))


def abc_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pareto classes within each catalog category (trimmed, upper-cased)."""
    metrics = products.product_metrics(read_sale_records(spark, data_dir))
    categories = read_product_catalog(spark, data_dir).select(
        "product_id", F.upper(F.trim(F.col("category"))).alias("category")
    )
    tagged = metrics.join(categories, "product_id", "left")
    classified = portfolio.abc_classify(tagged, by=["category"])
    return classified.select("category", "product_id", "total_amount", "cumulative_pct", "abc_class")


def product_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.product_growth(read_sale_records(spark, data_dir))


def bcg_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.bcg_classify(_period_metrics(spark, data_dir)).select(*portfolio.BCG_COLUMNS)


def bcg_analysis_mean_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.bcg_classify(_period_metrics(spark, data_dir), share="mean").select(*portfolio.BCG_COLUMNS)


def bcg_with_supplied_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = products.product_metrics(read_sale_records(spark, data_dir))
    supplied = read_growth_estimates(spark, data_dir).select(
        "product_id", F.col("growth_rate").alias("supplied_growth")
    )
    with_rates = metrics.join(supplied, "product_id", "left")
    return portfolio.bcg_classify(with_rates, growth="supplied_growth").select(*portfolio.BCG_COLUMNS)


def bcg_quadrant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.bcg_quadrant_summary(portfolio.bcg_classify(_period_metrics(spark, data_dir)))


def product_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.product_portfolio(_period_metrics(spark, data_dir))


def abc_bcg_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.abc_bcg_matrix(portfolio.product_portfolio(_period_metrics(spark, data_dir)))


def growth_band_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = _period_metrics(spark, data_dir).withColumn("growth_rate", portfolio.growth_rate())
    return portfolio.growth_band_disagreements(metrics, read_growth_estimates(spark, data_dir))


def growth_estimate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplied growth rates against the growth of sales in the periods that they describe."""
    estimates, periods = read_growth_estimates(spark, data_dir), read_estimate_periods(spark, data_dir)
    return portfolio.growth_estimate_check(estimates, periods, read_sale_records(spark, data_dir))


# DuckDB statements of what the jobs above return, over views named after the
# tables; tests compare each job with its statement.

PRODUCT_METRICS_SQL = f"WITH {PRODUCTS_CTE} SELECT product_id, total_amount, margin, quantity FROM products"

PRODUCT_SUMMARY_SQL = f"WITH {SUMMARY_CTE} SELECT * FROM summary"

PRODUCT_KPIS_SQL = f"""
WITH {SUMMARY_CTE}
SELECT count(*) AS products, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue
FROM summary
"""


def _top(by: str) -> str:
    return f"""
WITH {SUMMARY_CTE}
SELECT CAST(row_number() OVER (ORDER BY {by} DESC, product_id) AS INTEGER) AS rank,
       product_id, total_amount, quantity
FROM summary
QUALIFY rank <= 10
"""


TOP_PRODUCTS_BY_REVENUE_SQL = _top("total_amount")
TOP_PRODUCTS_BY_UNITS_SQL = _top("quantity")

SORTED_PRODUCT_PAGE_SQL = f"""
WITH {SUMMARY_CTE}
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, product_id) AS BIGINT) AS position,
       product_id, quantity, total_amount, num_sales, avg_price
FROM summary
QUALIFY position BETWEEN 31 AND 40
"""

EARLIEST_TRANSACTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY transaction_date, transaction_id, loaded_at) AS INTEGER) AS position,
       transaction_id, customer_id, transaction_date, product_id, quantity, unit_price, unit_cost,
       category, total_amount, total_cost, margin
FROM sale_records
QUALIFY position <= 5
"""

UNSOLD_PRODUCTS_SQL = """
SELECT product_id, product_name, category, unit_price, listed_at
FROM product_catalog c
WHERE NOT EXISTS (SELECT 1 FROM sale_records s WHERE s.product_id = c.product_id)
"""

ENRICH_WITH_CATALOG_SQL = """
SELECT s.transaction_id, s.customer_id, s.transaction_date, s.product_id, s.quantity, s.unit_price,
       s.unit_cost, s.category, s.total_amount, s.total_cost, s.margin,
       c.unit_price AS list_price, c.unit_cost AS catalog_cost, c.category AS catalog_category
FROM sale_records s LEFT JOIN product_catalog c ON s.product_id = c.product_id
"""

ABC_ANALYSIS_SQL = f"WITH {ABC_CTE} SELECT * FROM abc"

ABC_REVENUE_MIX_SQL = f"""
WITH {ABC_CTE}
SELECT abc_class, count(*) AS products,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_amount,
       CAST(sum(margin) AS DECIMAL(38,2)) AS margin,
       CASE WHEN sum(sum(total_amount)) OVER () = 0 THEN NULL
            ELSE CAST(sum(total_amount) AS DOUBLE) * 100 / CAST(sum(sum(total_amount)) OVER () AS DOUBLE) END
           AS revenue_pct
FROM abc GROUP BY abc_class
"""

ABC_BY_CATEGORY_SQL = f"""
WITH {PRODUCTS_CTE},
tagged AS (
    SELECT p.*, upper(trim(c.category)) AS category
    FROM products p LEFT JOIN product_catalog c ON p.product_id = c.product_id
),
running AS (
    SELECT *,
           sum(total_amount) OVER (PARTITION BY category) AS t,
           sum(total_amount) OVER (PARTITION BY category ORDER BY total_amount DESC, product_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM tagged
)
SELECT category, product_id, total_amount,
       CASE WHEN t > 0 THEN CAST(run AS DOUBLE) * 100 / CAST(t AS DOUBLE) END AS cumulative_pct,
       CASE WHEN t <= 0 THEN 'C' WHEN run * 100 <= t * 80 THEN 'A' WHEN run * 100 <= t * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM running
"""

PRODUCT_GROWTH_SQL = f"""
WITH {PRODUCTS_CTE}
SELECT product_id, current_revenue, prior_revenue, {GROWTH_EXPR} AS growth_rate FROM products
"""


def bcg_cte(high_share: str) -> str:
    return f"""
{PRODUCTS_CTE},
share_base AS (SELECT sum(total_amount) AS t, count(*) AS n FROM products),
bcg AS (
    SELECT product_id, total_amount, margin, quantity,
           CASE WHEN t = 0 THEN NULL ELSE CAST(total_amount AS DOUBLE) / CAST(t AS DOUBLE) END AS market_share,
           {GROWTH_EXPR} AS growth_rate,
           CASE WHEN {high_share} AND prior_revenue > 0
                     AND (current_revenue - prior_revenue) * 100 >= prior_revenue * 20 THEN 'Estrella'
                WHEN {high_share} AND prior_revenue > 0
                     AND (current_revenue - prior_revenue) * 100 < prior_revenue * 10 THEN 'Vaca'
                WHEN NOT ({high_share}) AND prior_revenue > 0
                     AND (current_revenue - prior_revenue) * 100 >= prior_revenue * 20 THEN 'Interrogante'
                ELSE 'Perro' END AS bcg_category
    FROM products, share_base
)"""


BCG_CTE = bcg_cte("total_amount * 100 >= t * 3")
BCG_ANALYSIS_SQL = f"WITH {BCG_CTE} SELECT * FROM bcg"
BCG_ANALYSIS_MEAN_SHARE_SQL = f"WITH {bcg_cte('total_amount * n >= t')} SELECT * FROM bcg"

BCG_WITH_SUPPLIED_GROWTH_SQL = f"""
WITH {PRODUCTS_CTE},
totals AS (SELECT sum(total_amount) AS t FROM products),
rated AS (
    SELECT p.*, t,
           CASE WHEN isnan(g.growth_rate) THEN NULL ELSE g.growth_rate END AS growth_rate
    FROM products p CROSS JOIN totals LEFT JOIN growth_estimates g ON p.product_id = g.product_id
)
SELECT product_id, total_amount, margin, quantity,
       CASE WHEN t = 0 THEN NULL ELSE CAST(total_amount AS DOUBLE) / CAST(t AS DOUBLE) END AS market_share,
       growth_rate,
       CASE WHEN total_amount * 100 >= t * 3 AND growth_rate >= 20 THEN 'Estrella'
            WHEN total_amount * 100 >= t * 3 AND growth_rate < 10 THEN 'Vaca'
            WHEN total_amount * 100 < t * 3 AND growth_rate >= 20 THEN 'Interrogante'
            ELSE 'Perro' END AS bcg_category
FROM rated
"""

BCG_QUADRANT_SUMMARY_SQL = f"""
WITH {BCG_CTE}
SELECT bcg_category, count(*) AS products,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_amount,
       CASE WHEN sum(sum(total_amount)) OVER () = 0 THEN NULL
            ELSE CAST(sum(total_amount) AS DOUBLE) * 100 / CAST(sum(sum(total_amount)) OVER () AS DOUBLE) END
           AS revenue_pct
FROM bcg GROUP BY bcg_category
"""

PRODUCT_PORTFOLIO_SQL = f"WITH {PORTFOLIO_CTE} SELECT * FROM portfolio"

ABC_BCG_MATRIX_SQL = f"""
WITH {PORTFOLIO_CTE}
SELECT abc_class, bcg_category, count(*) AS products,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_amount
FROM portfolio GROUP BY abc_class, bcg_category
"""

GROWTH_BAND_DISAGREEMENTS_SQL = f"""
WITH {PRODUCTS_CTE},
banded AS (
    SELECT p.product_id, {GROWTH_EXPR} AS measured_growth,
           CASE WHEN isnan(g.growth_rate) THEN NULL ELSE g.growth_rate END AS supplied_growth,
           CASE WHEN prior_revenue <= 0 THEN 'none'
                WHEN (current_revenue - prior_revenue) * 100 >= prior_revenue * 20 THEN 'high'
                WHEN (current_revenue - prior_revenue) * 100 >= prior_revenue * 10 THEN 'mid'
                ELSE 'low' END AS measured_band
    FROM products p LEFT JOIN growth_estimates g ON p.product_id = g.product_id
)
SELECT product_id, measured_growth, supplied_growth, measured_band,
       CASE WHEN supplied_growth IS NULL THEN 'none' WHEN supplied_growth >= 20 THEN 'high'
            WHEN supplied_growth >= 10 THEN 'mid' ELSE 'low' END AS supplied_band
FROM banded
WHERE measured_band <> supplied_band
"""

PRODUCT_TABLE_PAGES_SQL = f"WITH {SUMMARY_CTE}, pages AS (" + " UNION ALL ".join(
    f"SELECT '{name}' AS sort_by, '{way}' AS direction, row_number() OVER (ORDER BY {name} {way} NULLS LAST, product_id) AS position, * FROM summary"
    for name in ("product_id", "quantity", "total_amount", "num_sales", "avg_price")
    for way in ("asc", "desc")
) + f""")
SELECT sort_by, direction, position, (position - 1) // {PAGE_SIZE} AS page, product_id, quantity, total_amount, num_sales, avg_price
FROM pages"""

GROWTH_ESTIMATE_CHECK_SQL = """
WITH sums AS (
    SELECT p.product_id,
           coalesce(sum(total_amount) FILTER (WHERE transaction_date >= period_start AND transaction_date < period_end), 0) AS cur,
           coalesce(sum(total_amount) FILTER (
               WHERE transaction_date + INTERVAL 365 DAY >= period_start AND transaction_date + INTERVAL 365 DAY < period_end), 0) AS pri
    FROM estimate_periods p LEFT JOIN sale_records s ON s.product_id = p.product_id
    WHERE period_start < period_end
    GROUP BY p.product_id
),
rates AS (
    SELECT e.product_id, period_start, period_end, cur, pri,
           CASE WHEN NOT isnan(growth_rate) THEN growth_rate END AS supplied,
           CASE WHEN pri > 0 THEN CAST(cur - pri AS DOUBLE) * 100 / CAST(pri AS DOUBLE) END AS measured
    FROM growth_estimates e LEFT JOIN estimate_periods USING (product_id) LEFT JOIN sums USING (product_id)
)
SELECT product_id, period_start, period_end,
       CAST(cur AS DECIMAL(28,2)) AS current_revenue, CAST(pri AS DECIMAL(28,2)) AS prior_revenue,
       supplied AS supplied_growth, measured AS measured_growth,
       CASE WHEN supplied IS NOT NULL AND measured IS NOT NULL THEN
           (CASE WHEN supplied >= 20 THEN 2 WHEN supplied >= 10 THEN 1 ELSE 0 END)
           = (CASE WHEN (cur - pri) * 100 >= pri * 20 THEN 2 WHEN (cur - pri) * 100 >= pri * 10 THEN 1 ELSE 0 END) END AS same_band
FROM rates"""
