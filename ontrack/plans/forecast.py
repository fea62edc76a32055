"""Monthly demand of each product category, six months ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontrack.sources.tables import written

HORIZON = 6


def _month_sum(units: Column, first: Column, last: Column) -> Column:
    """Units of the months from ``first`` to ``last``, from a map by month; a month without lines has none."""
    months = F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    return F.aggregate(months, F.lit(0).cast("long"), lambda n, m: n + F.coalesce(units[m], F.lit(0)))


def demand_forecast(demand: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Units per category for the last ``horizon`` months, as a backtest, and for as many after them.

    A forecast is the category's monthly mean over the twelve months before
    the forecast starts, times the season: how the same month a year earlier
    compared with an average month, over all categories together.  A single
    category's month is too noisy to carry a season of its own.
    ``last_year_units`` is what the simplest forecast would say.
    """
    month = F.make_date("year", "month_number", F.lit(1)).alias("month")
    monthly = written(demand.groupBy(month, "category_name").agg(F.sum("units_sold").alias("units")), "demand")
    last = F.lit(monthly.agg(F.max("month")).first()[0]).cast("date")
    named = monthly.where("category_name IS NOT NULL")
    # A category has one entry for each calendar month, and so have all categories together.
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "units")))
    total = named.groupBy("month").agg(F.sum("units").alias("units")).agg(by_month).first()[0]
    together = F.create_map(*[F.lit(x) for pair in total.items() for x in pair]) if total else F.col("own")
    periods = F.sequence(F.add_months(last, 1 - horizon), F.add_months(last, horizon), F.expr("INTERVAL 1 MONTH"))
    own, period, known = F.col("own"), F.col("period"), F.col("known")
    rows = (
        named.groupBy("category_name").agg(by_month.alias("own"))
        .withColumn("period", F.explode(periods))
        .withColumn("known", F.when(period > last, last).otherwise(F.add_months(last, -horizon)))
    )
    level = _month_sum(own, F.add_months(known, -11), known) / 12
    average = _month_sum(together, F.add_months(known, -11), known) / 12
    season = F.when(average > 0, F.coalesce(together[F.add_months(period, -12)], F.lit(0)) / average).otherwise(1)
    return rows.select(
        "category_name", "period",
        F.when(period <= last, F.coalesce(own[period], F.lit(0))).alias("units"),
        (level * season).alias("forecast_units"),
        F.coalesce(own[F.add_months(period, -12)], F.lit(0)).alias("last_year_units"),
    )


def backtest_error(forecast: DataFrame) -> DataFrame:
    """Summed absolute error over the backtest months, beside that of repeating last year's units."""
    return forecast.where("units IS NOT NULL").agg(
        F.sum(F.abs(F.col("units") - F.col("forecast_units"))).alias("forecast_error"),
        F.sum(F.abs(F.col("units") - F.col("last_year_units"))).alias("last_year_error"),
    )
