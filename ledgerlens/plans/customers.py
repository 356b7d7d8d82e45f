"""Customer jobs over a folder of sales tables: each takes (spark, data_dir).

``data_dir`` holds ``sale_records.parquet`` and the other tables; every job
reads them with declared schemas and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import portfolio, products, quantiles, rfm, segments
from ledgerlens.plans.sql_parts import ABC_CTE, METRICS_CTE, SCORED_CTE, SEGMENT_STATS_CTE
from ledgerlens.schemas import SCORED_CUSTOMERS
from ledgerlens.session import kept, new_run_dir
from ledgerlens.sources.tables import read_sale_records

# The drill-down shows this segment unless another is chosen.
DRILLDOWN_SEGMENT = "Champions"
# Metrics as they stood at this instant, for the as-of view.
METRICS_AS_OF = "2024-07-01 00:00:00"


def scored_customers(spark: SparkSession, data_dir: str, scores_dir: str | None = None) -> DataFrame:
    """Customers scored and segmented: those saved under ``scores_dir``, or scored anew from the sales table."""
    if scores_dir:
        return spark.read.schema(SCORED_CUSTOMERS).parquet(f"{scores_dir}/customers")
    return rfm.rfm_segmentation(read_sale_records(spark, data_dir))


def save_scores(scored: DataFrame, scores_dir: str) -> None:
    """Write the scored customers, customers per segment and means per segment under ``scores_dir``."""
    spark = scored.sparkSession
    scored.write.mode("overwrite").parquet(f"{scores_dir}/customers")
    saved = spark.read.schema(SCORED_CUSTOMERS).parquet(f"{scores_dir}/customers")
    segments.segment_counts(saved).write.mode("overwrite").parquet(f"{scores_dir}/segment_counts")
    segments.segment_stats(saved).write.mode("overwrite").parquet(f"{scores_dir}/segment_means")


def analysis_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.analysis_date(read_sale_records(spark, data_dir))


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_metrics(read_sale_records(spark, data_dir))


def rfm_metrics_as_of(spark: SparkSession, data_dir: str, as_of: str = METRICS_AS_OF) -> DataFrame:
    return rfm.rfm_metrics(read_sale_records(spark, data_dir), as_of=as_of)


def quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantiles.quantile_edges(kept(rfm.rfm_metrics(read_sale_records(spark, data_dir))))


def approx_quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantiles.approx_quantile_edges(kept(rfm.rfm_metrics(read_sale_records(spark, data_dir))))


def quantile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = kept(rfm.rfm_metrics(read_sale_records(spark, data_dir)))
    return quantiles.quantile_scores(metrics).select("customer_id", "r_score", "f_score", "m_score")


def rfm_segmentation(spark: SparkSession, data_dir: str, scores_dir: str | None = None) -> DataFrame:
    """Score all customers and save them with their segment report, for the report jobs to read.

    The tables go under ``scores_dir``, or a folder of this run.
    """
    scores_dir = scores_dir or new_run_dir(spark, "rfm_segmentation")
    save_scores(scored_customers(spark, data_dir), scores_dir)
    return scored_customers(spark, data_dir, scores_dir)


def rfm_segmentation_keep_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segmentation(read_sale_records(spark, data_dir), on_duplicate_edges="keep")


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = kept(rfm.rfm_metrics(read_sale_records(spark, data_dir)))
    scored = quantiles.approx_quantile_scores(metrics)
    return rfm.assign_segments(rfm.rfm_code(scored)).select(*rfm.SCORED_COLUMNS)


def rfm_code_counts(spark: SparkSession, data_dir: str, scores_dir: str | None = None) -> DataFrame:
    return segments.rfm_code_counts(scored_customers(spark, data_dir, scores_dir))


def segment_counts(spark: SparkSession, data_dir: str, scores_dir: str | None = None) -> DataFrame:
    return segments.segment_counts(scored_customers(spark, data_dir, scores_dir))


def segment_stats(spark: SparkSession, data_dir: str, scores_dir: str | None = None) -> DataFrame:
    return segments.segment_stats(scored_customers(spark, data_dir, scores_dir))


def segment_report(spark: SparkSession, data_dir: str, scores_dir: str | None = None) -> DataFrame:
    return segments.segment_report(segments.segment_stats(scored_customers(spark, data_dir, scores_dir)))


def segment_profile(spark: SparkSession, data_dir: str, scores_dir: str | None = None) -> DataFrame:
    return segments.segment_profile(segments.segment_stats(scored_customers(spark, data_dir, scores_dir)))


def distinct_segments(spark: SparkSession, data_dir: str, scores_dir: str | None = None) -> DataFrame:
    return segments.distinct_segments(scored_customers(spark, data_dir, scores_dir))


def customer_kpis(spark: SparkSession, data_dir: str, scores_dir: str | None = None) -> DataFrame:
    return segments.customer_kpis(scored_customers(spark, data_dir, scores_dir) if scores_dir else rfm_metrics(spark, data_dir))


def segment_drilldown(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None, segment: str | None = DRILLDOWN_SEGMENT
) -> DataFrame:
    return segments.customers_in_segment(scored_customers(spark, data_dir, scores_dir), segment)


def report_from_saved_scores(spark: SparkSession, scores_dir: str) -> DataFrame:
    """Build the customer pages from the customers saved under ``scores_dir`` alone; sales are not read.

    Writes segment_report, segment_profile, distinct_segments and customer_kpis
    under its ``report`` folder. Returns customers and means per segment. The
    customers of a chosen segment come from ``segment_drilldown`` with the same folder.
    """
    saved = scored_customers(spark, "", scores_dir)
    stats = segments.segment_stats(saved)
    pages = {
        "segment_report": segments.segment_report(stats),
        "segment_profile": segments.segment_profile(stats),
        "distinct_segments": segments.distinct_segments(saved),
        "customer_kpis": segments.customer_kpis(saved),
    }
    for name, page in pages.items():
        page.write.mode("overwrite").parquet(f"{scores_dir}/report/{name}")
    return segments.segment_counts(saved).join(stats, "segment").select("segment", "customers", "recency", "frequency", "monetary")


def saved_scores_report(spark: SparkSession, data_dir: str, scores_dir: str | None = None) -> DataFrame:
    """Score and save all customers, then build the report from the saved table."""
    scores_dir = scores_dir or new_run_dir(spark, "saved_scores_report")
    rfm_segmentation(spark, data_dir, scores_dir)
    return report_from_saved_scores(spark, scores_dir)


def segment_revenue_share(spark: SparkSession, data_dir: str, scores_dir: str | None = None) -> DataFrame:
    return segments.segment_revenue_share(scored_customers(spark, data_dir, scores_dir))


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = read_sale_records(spark, data_dir)
    return segments.segment_top_products(tx, rfm.rfm_segmentation(tx))


def segment_abc_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = read_sale_records(spark, data_dir)
    classes = portfolio.abc_classify(products.product_metrics(tx))
    return segments.segment_class_revenue(tx, rfm.rfm_segmentation(tx), classes)


# DuckDB statements of what the jobs above return, over views named after the
# tables; tests compare each job with its statement.

ANALYSIS_DATE_SQL = "SELECT max(transaction_date) AS analysis_date FROM sale_records"

RFM_METRICS_SQL = f"WITH {METRICS_CTE} SELECT * FROM metrics"

RFM_METRICS_AS_OF_SQL = """
SELECT customer_id,
       CAST((epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(max(transaction_date))) // 86400000000 AS BIGINT) AS recency,
       CAST(count(*) AS BIGINT) AS frequency,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS monetary
FROM sale_records
WHERE customer_id IS NOT NULL AND transaction_date <= TIMESTAMP '2024-07-01 00:00:00'
GROUP BY customer_id
"""


def _edges(metric: str) -> str:
    cuts = ", ".join(
        f"quantile_cont(CAST({metric} AS DOUBLE), {k / 5}) AS edge_{k}" for k in range(6)
    )
    return f"SELECT '{metric}' AS metric, {cuts} FROM metrics"


QUANTILE_EDGES_SQL = f"""
WITH {METRICS_CTE}
{_edges('recency')}
UNION ALL {_edges('frequency')}
UNION ALL {_edges('monetary')}
"""

QUANTILE_SCORES_SQL = f"WITH {SCORED_CTE} SELECT customer_id, r_score, f_score, m_score FROM scored"

RFM_SEGMENTATION_SQL = f"WITH {SCORED_CTE} SELECT * FROM scored"

RFM_CODE_COUNTS_SQL = f"""
WITH {SCORED_CTE}
SELECT rfm_code, min(segment) AS segment, count(*) AS customers FROM scored GROUP BY rfm_code
"""

SEGMENT_COUNTS_SQL = f"""
WITH {SCORED_CTE}
SELECT segment, count(*) AS customers FROM scored GROUP BY segment ORDER BY customers DESC, segment
"""

SEGMENT_STATS_SQL = f"WITH {SEGMENT_STATS_CTE} SELECT * FROM stats"

SEGMENT_REPORT_SQL = f"""
WITH {SEGMENT_STATS_CTE}
SELECT segment,
       round_even(recency * 10, 0) / 10 AS recency,
       round_even(frequency * 10, 0) / 10 AS frequency,
       round_even(monetary * 100, 0) / 100 AS monetary
FROM stats
"""


def _normalised(metric: str, invert: bool) -> str:
    scaled = (
        f"({metric} - min({metric}) OVER ()) / nullif(max({metric}) OVER () - min({metric}) OVER (), 0)"
    )
    value = f"1 - {scaled}" if invert else scaled
    return f"SELECT segment, '{metric}' AS metric, CAST({value} AS DOUBLE) AS value FROM stats"


SEGMENT_PROFILE_SQL = f"""
WITH {SEGMENT_STATS_CTE}
{_normalised('recency', True)}
UNION ALL {_normalised('frequency', False)}
UNION ALL {_normalised('monetary', False)}
"""

DISTINCT_SEGMENTS_SQL = f"""
WITH {SCORED_CTE}
SELECT segment, min(customer_id) AS first_customer_id,
       CAST(row_number() OVER (ORDER BY min(customer_id)) AS INTEGER) AS position
FROM scored GROUP BY segment
"""

CUSTOMER_KPIS_SQL = f"""
WITH {SCORED_CTE}
SELECT count(*) AS customers,
       CAST(coalesce(sum(monetary), 0) AS DECIMAL(38,2)) AS total_value,
       CAST(coalesce(sum(monetary), 0) AS DOUBLE) / count(*) AS mean_value
FROM scored
"""

SEGMENT_DRILLDOWN_SQL = f"WITH {SCORED_CTE} SELECT * FROM scored WHERE segment = 'Champions'"

SEGMENT_REVENUE_SHARE_SQL = f"""
WITH {SCORED_CTE}
SELECT segment, count(*) AS customers,
       CAST(sum(monetary) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(monetary) AS DOUBLE) * 100 / CAST(sum(sum(monetary)) OVER () AS DOUBLE) AS revenue_pct
FROM scored GROUP BY segment
"""


SEGMENT_TOP_PRODUCTS_SQL = f"""
WITH {SCORED_CTE}
SELECT segment, CAST(row_number() OVER (PARTITION BY segment ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
       product_id, revenue
FROM (
    SELECT c.segment, s.product_id, CAST(coalesce(sum(s.total_amount), 0) AS DECIMAL(28,2)) AS revenue
    FROM sale_records s JOIN scored c ON s.customer_id = c.customer_id
    GROUP BY c.segment, s.product_id
)
QUALIFY rank <= 10
"""

SEGMENT_ABC_REVENUE_SQL = f"""
WITH {SCORED_CTE},
{ABC_CTE}
SELECT c.segment, a.abc_class, count(*) AS lines,
       CAST(coalesce(sum(s.total_amount), 0) AS DECIMAL(38,2)) AS revenue
FROM sale_records s JOIN scored c ON s.customer_id = c.customer_id JOIN abc a ON s.product_id = a.product_id
GROUP BY c.segment, a.abc_class
"""

SAVED_SCORES_REPORT_SQL = f"""
WITH {SEGMENT_STATS_CTE}, counts AS (SELECT segment, count(*) AS customers FROM scored GROUP BY segment)
SELECT segment, customers, recency, frequency, monetary FROM stats JOIN counts USING (segment)"""
