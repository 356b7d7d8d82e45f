"""What customers will spend next, from how often and for how much they have bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import instant, safe_ratio
from ledgerlens.schemas import MONEY_SUM

#: A customer's average purchase counts as if they had made so many more at the average of all customers.
PRIOR_PURCHASES = 5


def _spending(bought: Column, average: Column | str) -> Column:
    """Purchases so far times the customer's average purchase, drawn towards that of all customers if there are few."""
    n, total = F.count_if(bought), F.coalesce(F.sum(F.when(bought, F.col("total_amount"))), F.lit(0)).cast("double")
    average = average if isinstance(average, Column) else F.col(average)
    return n * (total + PRIOR_PURCHASES * average) / (n + PRIOR_PURCHASES)


def spend_forecast(tx: DataFrame, at: str | Column, days: int = 180) -> DataFrame:
    """customer_id and forecast_spend: what each customer up to ``at`` is expected to spend in the ``days`` after it.

    Spending goes on at each customer's average pace, times how much faster all
    customers spent in the last ``days`` than their pace before let expect. Only
    sales up to ``at`` are read. The forecast is never negative.
    """
    at, time, span = instant(at), F.col("transaction_date"), F.make_dt_interval(F.lit(days))
    known = tx.where(time <= at)
    earlier = time <= at - span
    seconds = lambda end: F.timestamp_diff("SECOND", F.min("transaction_date"), end).cast("double")
    averages = known.agg(
        F.coalesce(F.avg("total_amount"), F.lit(0)).cast("double").alias("average"),
        F.coalesce(F.avg(F.when(earlier, F.col("total_amount"))), F.lit(0)).cast("double").alias("average_before"),
        F.greatest(safe_ratio(F.lit(days * 86400.0), seconds(at)), F.lit(0.0)).alias("pace"),
        F.greatest(safe_ratio(F.lit(days * 86400.0), seconds(at - span)), F.lit(0.0)).alias("pace_before"),
    )
    # One row of averages beside every sale.
    sales = known.where("customer_id IS NOT NULL").select("customer_id", "transaction_date", "total_amount").crossJoin(F.broadcast(averages))
    before = F.count_if(earlier) > 0
    customers = sales.groupBy("customer_id").agg(
        (_spending(F.lit(True), F.max("average")) * F.coalesce(F.max("pace"), F.lit(1.0))).alias("expected"),
        F.when(before, _spending(earlier, F.max("average_before")) * F.max("pace_before")).alias("expected_before"),
        F.when(before, F.coalesce(F.sum(F.when(~earlier, F.col("total_amount"))), F.lit(0)).cast("double")).alias("spent"),
    )
    trend = customers.agg(safe_ratio(F.sum("spent"), F.sum("expected_before")).alias("trend"))
    faster = F.when(F.col("trend") > 0, F.col("trend")).otherwise(1.0)
    return customers.crossJoin(F.broadcast(trend)).select("customer_id", F.greatest(F.col("expected") * faster, F.lit(0.0)).alias("forecast_spend"))


def proved_forecast(tx: DataFrame, days: int = 180) -> DataFrame:
    """The forecast made ``days`` before the latest sale, beside what each customer has spent since."""
    latest = tx.agg(F.max("transaction_date")).first()[0]
    if latest is None:
        return tx.select("customer_id", F.lit(0.0).alias("forecast_spend"), F.lit(0).cast(MONEY_SUM).alias("actual_spend"))
    cut = instant(latest) - F.make_dt_interval(F.lit(days))
    since = tx.where(F.col("transaction_date") > cut).groupBy("customer_id").agg(F.sum("total_amount").cast(MONEY_SUM).alias("actual_spend"))
    return spend_forecast(tx, cut, days).join(since, "customer_id", "left").select(
        "customer_id", "forecast_spend", F.coalesce("actual_spend", F.lit(0).cast(MONEY_SUM)).alias("actual_spend")
    )
