"""Weekly demand of products, forecast from their sales rates and the season."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ranking import frozen

WEEKS = 4
HORIZON = 7 * WEEKS
YEAR = 364  # whole weeks, so that weekdays agree
#: Earlier dates to learn from: one horizon apart, a year in all.
LESSONS = YEAR // HORIZON
RATES = {"month_rate": HORIZON, "quarter_rate": 91, "year_rate": YEAR}
FEATURES = [*RATES, "seasonal_rate"]


def weekly_sales(daily: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Per date, product sold by then and coming week: sales rates up to the date, and the units sold in that week.

    ``daily`` has a row per product and day with ``units`` and ``n_lines``. Rates are units a week. The seasonal rate
    is the year's rate times how busy the whole shop was around the same week a year earlier; lines measure that,
    since one bulk order can outweigh a week of units.
    """
    age = F.datediff("as_of", "InvoiceDate")
    seen = daily.withColumn("as_of", F.explode(F.array(*[F.lit(d) for d in dates]))).filter(age >= -HORIZON)
    weeks = range(WEEKS)
    by_product = (
        seen.groupBy("as_of", "StockCode")
        .agg(
            F.count_if(age >= 0).alias("days_sold"),
            *[
                (F.coalesce(F.sum(F.when(age.between(0, days - 1), F.col("units"))), F.lit(0)) * 7 / days).alias(name)
                for name, days in RATES.items()
            ],
            *[
                F.coalesce(F.sum(F.when(age.between(-7 * k - 7, -7 * k - 1), F.col("units"))), F.lit(0)).alias(f"units_{k}")
                for k in weeks
            ],
        )
        .filter("days_sold > 0")
    )
    # One row per date. Three weeks around the week a year ago, against the daily mean of the year.
    busy = [F.sum(F.when(age.between(YEAR - 14 - 7 * k, YEAR + 6 - 7 * k), F.col("n_lines"))) / 21 for k in weeks]
    usual = F.sum(F.when(age.between(0, YEAR - 1), F.col("n_lines"))) / YEAR
    seasons = seen.groupBy("as_of").agg(*[F.coalesce(b / usual, F.lit(1.0)).alias(f"season_{k}") for k, b in enumerate(busy)])
    week = F.explode(
        F.array(
            *[
                F.struct(
                    F.date_add("as_of", 1 + 7 * k).alias("week_start"),
                    (F.col("year_rate") * F.col(f"season_{k}")).alias("seasonal_rate"),
                    F.col(f"units_{k}").cast("double").alias("units_sold"),
                )
                for k in weeks
            ]
        )
    ).alias("week")
    rates = [F.col(name).cast("double").alias(name) for name in RATES]
    return by_product.join(F.broadcast(seasons), "as_of").select("as_of", "StockCode", *rates, week).select(
        "as_of", "StockCode", *RATES, "week.*"
    )


def _forecast(weeks: DataFrame, as_of: dt.date) -> DataFrame:
    """The weeks after ``as_of`` with ``units_forecast``, learned from the dates whose weeks were over by then."""
    lessons = [as_of - dt.timedelta(days=HORIZON * k) for k in range(1, LESSONS + 1)]
    known, rows = weeks.filter(F.col("as_of").isin(lessons)), weeks.filter(F.col("as_of") == F.lit(as_of))
    if known.isEmpty():
        return rows.withColumn("units_forecast", F.col("quarter_rate"))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LinearRegression(labelCol="units_sold", predictionCol="expected", fitIntercept=False, regParam=0.01),
        ]
    ).fit(known)
    return model.transform(rows).withColumn("units_forecast", F.greatest("expected", F.lit(0.0)))


def backtest_errors(forecasts: DataFrame) -> tuple[float, float]:
    """Summed squared errors of the forecast and of the weekly mean of the last 91 days, where the outcome is known."""
    error = [F.sum(F.pow(F.col("units_sold") - F.col(c), 2)) for c in ("units_forecast", "quarter_rate")]
    return tuple(forecasts.filter("units_sold IS NOT NULL").agg(*error).first())


def product_demand_forecast(gold_lines: DataFrame) -> DataFrame:
    """Units that each product will sell in each of the next four weeks, from the latest sale date and four weeks before.

    Each of the two dates has a linear model of its own, fitted to the thirteen dates before it that lie four weeks
    apart, so no forecast uses a later line. Units sold are null for the latest date; for the earlier one they serve
    as back-test, and its error is printed beside that of a plain mean. Without earlier sales to learn from, the
    forecast is the mean of the last 91 days.
    """
    daily = frozen(
        gold_lines.filter(~F.col("IsReturn") & F.col("InvoiceDate").isNotNull())
        .groupBy("StockCode", "InvoiceDate")
        .agg(F.sum("Quantity").alias("units"), F.count(F.lit(1)).alias("n_lines"))
    )
    now = daily.agg(F.max("InvoiceDate")).first()[0] or dt.date(1970, 1, 1)
    weeks = frozen(weekly_sales(daily, [now - dt.timedelta(days=HORIZON * k) for k in range(LESSONS + 2)]))
    tested = _forecast(weeks, now - dt.timedelta(days=HORIZON))
    learned, plain = backtest_errors(tested)
    if learned is not None:
        print(f"demand forecast: back-test squared error {learned:.6g}, {plain:.6g} for the mean of 91 days")
    latest = _forecast(weeks, now).withColumn("units_sold", F.lit(None).cast("double"))
    columns = ["as_of", "StockCode", "week_start", "units_forecast", "units_sold"]
    return tested.select(columns).unionByName(latest.select(columns))
