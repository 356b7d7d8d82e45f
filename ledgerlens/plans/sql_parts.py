"""Common table expressions shared by the DuckDB statements of the jobs.

Each job module ends with ``NAME_SQL`` constants: standalone DuckDB queries
over views named after the tables (``sale_records``, ``product_catalog``,
``growth_estimates``) that state what the job returns. They take the direct
route one can check by eye (unpartitioned windows, rank-based quintiles,
exact decimal threshold tests) while the Spark jobs compute the same results
with distributed plans. Tests run both and compare them.
"""

from __future__ import annotations

LATEST_SALE = "(SELECT max(transaction_date) FROM sale_records)"

# Per-customer recency (whole 24-hour periods), frequency and monetary value.
METRICS_CTE = f"""
metrics AS (
    SELECT customer_id,
           CAST((epoch_us({LATEST_SALE}) - epoch_us(max(transaction_date))) // 86400000000 AS BIGINT) AS recency,
           CAST(count(*) AS BIGINT) AS frequency,
           CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS monetary
    FROM sale_records
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)"""


def quintile_bin(rank: str) -> str:
    """max(1, ceil(5 (rank - 1) / (n - 1))), 1 when n = 1, in integer arithmetic."""
    return f"(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * ({rank} - 1) + n - 2) // (n - 1)) END)"


SCORED_CTE = f"""
{METRICS_CTE},
ranked AS (
    SELECT *, count(*) OVER () AS n,
           rank() OVER (ORDER BY recency) AS rr,
           rank() OVER (ORDER BY frequency) AS rf,
           rank() OVER (ORDER BY monetary) AS rm
    FROM metrics
),
scores AS (
    SELECT customer_id, recency, frequency, monetary,
           CAST(6 - {quintile_bin('rr')} AS INTEGER) AS r_score,
           CAST({quintile_bin('rf')} AS INTEGER) AS f_score,
           CAST({quintile_bin('rm')} AS INTEGER) AS m_score
    FROM ranked
),
scored AS (
    SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score,
           CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code,
           CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
                WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Leales'
                WHEN r_score >= 3 AND f_score >= 1 AND m_score >= 2 THEN 'Potenciales'
                WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'En riesgo'
                WHEN r_score <= 1 AND f_score <= 1 AND m_score <= 1 THEN 'Perdidos'
                ELSE 'Regular' END AS segment
    FROM scores
)"""

SEGMENT_STATS_CTE = f"""
{SCORED_CTE},
stats AS (
    SELECT segment,
           round_even(avg(recency) * 100, 0) / 100 AS recency,
           round_even(avg(frequency) * 100, 0) / 100 AS frequency,
           round_even(CAST(avg(monetary) AS DOUBLE) * 100, 0) / 100 AS monetary
    FROM scored
    GROUP BY segment
)"""

# Per-product sums over all rows, customerless and repeated ones included.
PRODUCTS_CTE = f"""
products AS (
    SELECT product_id,
           CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS total_amount,
           CAST(coalesce(sum(margin), 0) AS DECIMAL(28,2)) AS margin,
           CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
           CAST(count(*) AS BIGINT) AS num_sales,
           CAST(coalesce(sum(total_amount) FILTER (
               WHERE transaction_date > {LATEST_SALE} - INTERVAL 365 DAY
                 AND transaction_date <= {LATEST_SALE}), 0) AS DECIMAL(28,2)) AS current_revenue,
           CAST(coalesce(sum(total_amount) FILTER (
               WHERE transaction_date > {LATEST_SALE} - INTERVAL 730 DAY
                 AND transaction_date <= {LATEST_SALE} - INTERVAL 365 DAY), 0) AS DECIMAL(28,2)) AS prior_revenue
    FROM sale_records
    GROUP BY product_id
)"""

# Quantity-weighted average price, rounded to cents half to even, exactly.
SUMMARY_CTE = f"""
{PRODUCTS_CTE},
cents AS (
    SELECT *, CAST(total_amount * 100 AS HUGEINT) * sign(quantity) AS c, abs(quantity) AS q FROM products
),
split AS (
    SELECT *, ((c % q) + q) % q AS rem FROM cents WHERE q > 0
),
rounded AS (
    SELECT product_id, (c - rem) // q + CASE WHEN 2 * rem > q OR (2 * rem = q AND ((c - rem) // q) % 2 <> 0)
                                             THEN 1 ELSE 0 END AS price_cents
    FROM split
),
summary AS (
    SELECT p.product_id, p.quantity, p.total_amount, p.num_sales,
           CAST(r.price_cents AS DOUBLE) / 100 AS avg_price
    FROM products p LEFT JOIN rounded r USING (product_id)
)"""

# Pareto classes: running revenue including the product, exact thresholds.
ABC_CTE = f"""
{PRODUCTS_CTE},
totals AS (SELECT sum(total_amount) AS t FROM products),
running AS (
    SELECT products.*, totals.t,
           sum(total_amount) OVER (ORDER BY total_amount DESC, product_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM products, totals
),
abc AS (
    SELECT product_id, total_amount, margin, quantity,
           CASE WHEN t > 0 THEN CAST(total_amount AS DOUBLE) * 100 / CAST(t AS DOUBLE) END AS revenue_pct,
           CASE WHEN t > 0 THEN CAST(run AS DOUBLE) * 100 / CAST(t AS DOUBLE) END AS cumulative_pct,
           CASE WHEN t <= 0 THEN 'C'
                WHEN run * 100 <= t * 80 THEN 'A'
                WHEN run * 100 <= t * 95 THEN 'B'
                ELSE 'C' END AS abc_class
    FROM running
)"""


GROWTH_EXPR = "CASE WHEN prior_revenue > 0 THEN CAST(current_revenue - prior_revenue AS DOUBLE) * 100 / CAST(prior_revenue AS DOUBLE) END"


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

PORTFOLIO_CTE = f"""
{ABC_CTE},
{BCG_CTE.replace(PRODUCTS_CTE + ",", "", 1)},
portfolio AS (
    SELECT a.product_id, a.total_amount, a.margin, a.quantity, a.revenue_pct, a.cumulative_pct, a.abc_class,
           round_even(b.market_share * 10000, 0) / 10000 AS market_share,
           round_even(b.growth_rate * 10, 0) / 10 AS growth_rate,
           b.bcg_category
    FROM abc a JOIN bcg b ON a.product_id = b.product_id
)"""
