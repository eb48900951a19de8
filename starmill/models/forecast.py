"""Monthly revenue forecasts per category: last year's level plus average growth, allocated by seasonal share."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lag,
    lead,
    lit,
    median,
    pmod,
    sequence,
    try_divide,
    when,
)

from starmill.functions.dates import date_literal, month_start, months_crossed
from starmill.plans.layers import Source, open_layers
from starmill.storage.scratch import checkpoint

MONTHS_PER_YEAR = 12

# Deviations from the median at which a year gets half weight: for growth as a fraction of the latest level, and for a
# month's share of annual revenue.
GROWTH_SCALE, SHARE_SCALE = 0.1, 0.05


def sales_forecast(
    spark: SparkSession, source: Source, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Forecast revenue per category for twelve months from the month of `cutoff`, training on all earlier months.

    The output includes actual revenue as the ground truth and prior-year revenue as a seasonal naive baseline.
    """
    forecast_start = month_start(date_literal(cutoff))
    month = col("month")
    totals = open_layers(spark, source).gold.totals(
        "category", month=months_crossed(forecast_start, "order_date")
    )
    series = _fill_months(checkpoint(totals.filter(month < MONTHS_PER_YEAR)))
    with_baseline = series.withColumn(
        "last_year_revenue",
        lag("revenue", MONTHS_PER_YEAR, 0).over(_category_month_window()),
    )
    return (
        _with_forecast(with_baseline)
        .filter(month >= 0)
        .select(
            "category",
            add_months(forecast_start, month).alias("forecast_month"),
            col("revenue").alias("actual_revenue"),
            "last_year_revenue",
            "forecast_revenue",
        )
    )


def _category_month_window() -> WindowSpec:
    return Window.partitionBy("category").orderBy("month")


def _fill_months(totals: DataFrame) -> DataFrame:
    """Zero-fill each category with history to whole years, through the forecast year. Month 0 is the cutoff month."""
    first_month = col("first")
    category_starts = (
        totals.groupBy("category")
        .agg(F.min("month").alias("first"))
        .filter(first_month < 0)
    )
    month_spine = category_starts.withColumn(
        "month",
        explode(
            sequence(
                first_month - pmod(first_month, lit(MONTHS_PER_YEAR)),
                lit(MONTHS_PER_YEAR - 1),
            )
        ),
    )
    actuals = totals.select("category", "month", "sales_amount").toDF(
        "sold_category", "sold_month", "revenue"
    )
    join_condition = col("category").eqNullSafe(col("sold_category")) & (
        col("month") == col("sold_month")
    )
    return (
        month_spine.join(actuals, join_condition, "left")
        .select(*month_spine.columns, "revenue")
        .fillna({"revenue": 0})
    )


def _with_forecast(series: DataFrame) -> DataFrame:
    """Add `forecast_revenue`, fitting each category on pre-cutoff months only.

    Months before a category's first sale are imputed from the following year, so its launch is not mistaken for
    growth or seasonality. Years with no revenue are excluded from the seasonal estimates.
    """
    month = col("month")
    past_revenue = col("past")
    level = col("level")
    category_window = Window.partitionBy("category")
    season_window = Window.partitionBy("category", pmod(month, lit(MONTHS_PER_YEAR)))
    year_window = Window.partitionBy("category", floor(month / MONTHS_PER_YEAR))

    observed_revenue = when(
        month < 0, greatest(col("revenue").cast("double"), lit(0.0))
    )
    imputed_revenue = coalesce(
        lead(observed_revenue, MONTHS_PER_YEAR).over(_category_month_window()), lit(0.0)
    )
    previous_level = lag(level, MONTHS_PER_YEAR).over(_category_month_window())
    components = (
        series.withColumn(
            "past",
            when(month < col("first"), imputed_revenue).otherwise(observed_revenue),
        )
        .withColumn("level", F.sum(past_revenue).over(year_window))
        .withColumn("latest", F.max(when(month == -1, level)).over(category_window))
        .withColumn("growth", when(level + previous_level > 0, level - previous_level))
        .withColumn("share", try_divide(past_revenue, level))
    )
    estimates = _with_robust_mean(
        _with_robust_mean(
            components, "growth", GROWTH_SCALE * col("latest") + 1, category_window
        ),
        "share",
        SHARE_SCALE,
        season_window,
    )
    normalized_share = try_divide("share", F.sum("share").over(year_window))
    return estimates.withColumn(
        "forecast_revenue",
        greatest((col("latest") + col("growth")) * normalized_share, lit(0.0)),
    )


def _with_robust_mean(
    rows: DataFrame, name: str, scale: Column | float, window: WindowSpec
) -> DataFrame:
    """Replace a column with its weighted mean over `window` (0 if undefined), using Cauchy weights around the median.

    Outliers, such as a year with an unusually large order, are downweighted rather than dropped.
    """
    weighted = rows.withColumn(
        "weight", 1 / (1 + ((col(name) - median(name).over(window)) / scale) ** 2)
    )
    mean = F.sum(col(name) * col("weight")).over(window) / F.sum("weight").over(window)
    return weighted.withColumn(name, coalesce(mean, lit(0.0)))
