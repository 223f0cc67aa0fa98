"""Forecast monthly submissions from each source's linear trend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroll.keys import SOURCE_KEY
from tallyroll.storage.scratch import materialize


def forecast_submissions(cases: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast each source's monthly submissions for the next `horizon` months with a least-squares linear fit.

    Each time series runs from the source's first month to the latest month across all sources. Months without
    submissions contribute nothing to the regression sums, so no gap filling is needed.
    """
    month_index = "year(submitted_on) * 12 + month(submitted_on) - 1"
    source_stats = materialize(
        cases.where("submitted_on IS NOT NULL")
        .selectExpr(*SOURCE_KEY, f"{month_index} AS month")
        .groupBy(*SOURCE_KEY)
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").alias("cases"),
            F.sum("month").alias("month_sum"),
        )
    )
    series = source_stats.withColumn(
        "last_month", source_stats.select(F.max("last_month")).scalar()
    ).withColumns(
        {
            "months": F.expr("last_month - first_month + 1"),
            "middle": F.expr("(first_month + last_month) / 2"),
        }
    )
    # For n consecutive months, the sum of squared deviations from the mean is (n^3 - n) / 12.
    slope = F.expr(
        "coalesce(try_divide(month_sum - middle * cases, (pow(months, 3) - months) / 12), 0)"
    )
    forecast_month = F.explode(
        F.expr(f"sequence(last_month + 1, last_month + {horizon})")
    )
    return (
        series.withColumn("slope", slope)
        .withColumn("month", forecast_month)
        .selectExpr(
            *SOURCE_KEY,
            "make_date(CAST(month DIV 12 AS INT), month % 12 + 1, 1) AS month_start",
            "months",
            "greatest(cases / months + slope * (month - middle), 0) AS forecast",
        )
    )
