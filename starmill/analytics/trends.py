"""Sales trends. All windows run over one row per day, month or year, so the date range bounds their size."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    try_divide,
    when,
    year,
)

from starmill.functions.amounts import sum_or_zero
from starmill.functions.dates import date_literal, month_start
from starmill.plans.layers import Source, open_layers
from starmill.plans.star import aggregate_orders


def monthly_sales_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue, order and buyer counts, month-over-month revenue change and cumulative revenue.

    Orders and buyers are counted separately because two distinct counts in one aggregation would triple the rows.
    """
    gold = open_layers(spark, source).gold
    month = month_start("order_date")
    buyer_totals_df = gold.totals("customer_id", "customer_keys", order_month=month)
    monthly_df = buyer_totals_df.groupBy("order_month").agg(
        sum_or_zero("sales_amount").alias("revenue"),
        sum_or_zero("customer_keys").alias("total_customers"),
    )
    orders_df = gold.sales.groupBy(month.alias("order_month")).agg(
        count_distinct("order_number").alias("total_orders")
    )

    month_window = Window.orderBy("order_month")
    is_consecutive = lag("order_month").over(month_window) == add_months(
        "order_month", -1
    )
    return monthly_df.join(orders_df, "order_month").select(
        "order_month",
        "revenue",
        "total_orders",
        "total_customers",
        when(is_consecutive, col("revenue") - lag("revenue").over(month_window)).alias(
            "revenue_change"
        ),
        F.sum("revenue").over(month_window).alias("running_revenue"),
    )


def product_yearly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return yearly and prior-year revenue per product, with the growth rate if prior-year revenue is positive."""
    totals_df = open_layers(spark, source).gold.totals(
        "product_key", "product_name", order_year=year("order_date")
    )
    yearly_df = totals_df.dropna(subset=["product_key", "order_year"]).select(
        "product_key",
        "order_year",
        "product_name",
        coalesce("sales_amount", lit(0)).alias("revenue"),
    )
    previous_year_window = (
        Window.partitionBy("product_key").orderBy("order_year").rangeBetween(-1, -1)
    )
    previous_revenue = col("previous_revenue")
    return yearly_df.withColumn(
        "previous_revenue", F.sum("revenue").over(previous_year_window)
    ).withColumn(
        "growth_rate",
        when(
            previous_revenue > 0, (col("revenue") - previous_revenue) / previous_revenue
        ),
    )


def order_behavior(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly order metrics: size, value, days to ship, late orders and days between a customer's orders.

    A customer's same-day orders have a gap of 0 days, so orders are pre-aggregated by customer and day, and the
    window runs over the daily rows only.
    """
    # Customer keys increase with ids, so an order's smallest matched id corresponds to its smallest key.
    buyer_id = F.min(when(col("customer_keys").isNotNull(), col("customer_id")))
    lines_df = open_layers(spark, source).gold.lines("customer_id", "customer_keys")
    orders_df = aggregate_orders(lines_df, buyer=buyer_id).filter(
        col("order_date").isNotNull()
    )
    days_to_ship = datediff("shipping_date", "order_date")
    daily_df = orders_df.groupBy("buyer", "order_date").agg(
        count("*").alias("orders"),
        F.sum("line_count").alias("lines"),
        F.sum("sales_amount").alias("value"),
        count("sales_amount").alias("valued"),
        F.sum(days_to_ship).alias("days_to_ship"),
        count(days_to_ship).alias("shipped"),
        count_if(col("shipping_date") > col("due_date")).alias("late"),
    )
    has_buyer = col("buyer").isNotNull()
    previous_order_date = lag("order_date").over(
        Window.partitionBy("buyer").orderBy("order_date")
    )
    gaps_df = daily_df.withColumn(
        "gap", when(has_buyer, datediff("order_date", previous_order_date))
    ).withColumn(
        "repeats",
        when(has_buyer, col("orders") - col("gap").isNull().cast("int")).otherwise(0),
    )
    return gaps_df.groupBy(month_start("order_date").alias("order_month")).agg(
        F.sum("orders").alias("total_orders"),
        (F.sum("lines") / F.sum("orders")).alias("avg_lines"),
        try_divide(F.sum("value"), F.sum("valued")).alias("avg_order_value"),
        try_divide(F.sum("days_to_ship"), F.sum("shipped")).alias("avg_days_to_ship"),
        F.sum("late").alias("late_orders"),
        F.sum("repeats").alias("repeat_orders"),
        try_divide(sum_or_zero("gap"), F.sum("repeats")).alias(
            "avg_days_since_previous"
        ),
    )


def order_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily placed and shipped order counts and the end-of-day backlog, from the first order to the run date.

    An order is open from its order date (or its earliest other date, if that is null) until it ships. It is overdue
    if it is still open at the end of its due date. Orders with a null shipping date stay open and are also counted
    in `unshipped_orders`. A shipping date before the order date is clamped to the order date. Each order produces
    one event per status change rather than one row per open day.
    """
    layers = open_layers(spark, source)
    day = col("calendar_date")
    due_date = col("due_date")
    is_unshipped = isnull("shipping_date")
    placed_date = coalesce("order_date", least("shipping_date", due_date))
    shipped_date = when(~is_unshipped, greatest("shipping_date", placed_date))
    is_late = due_date.isNotNull() & (is_unshipped | (shipped_date > due_date))
    event_dates = {
        "placed": placed_date,
        "shipped": shipped_date,
        "fell_overdue": when(is_late, greatest(due_date, placed_date)),
        "caught_up": when(is_late, shipped_date),
        "never_shipped": when(is_unshipped, placed_date),
    }
    events_df = (
        aggregate_orders(layers.gold.sales)
        .withColumns(event_dates)
        .unpivot([], list(event_dates), "event", "calendar_date")
    )
    run_date = date_literal(layers.run_time.date())
    event_counts = (count_if(col("event") == name).alias(name) for name in event_dates)

    date_window = Window.orderBy(day)
    event_days_df = (
        events_df.filter(day <= run_date)
        .groupBy(day)
        .agg(*event_counts)
        .withColumns(
            {
                "open_orders": F.sum(col("placed") - col("shipped")).over(date_window),
                "overdue_orders": F.sum(col("fell_overdue") - col("caught_up")).over(
                    date_window
                ),
                "unshipped_orders": F.sum("never_shipped").over(date_window),
                "quiet_until": coalesce(
                    date_sub(lead(day).over(date_window), 1), run_date
                ),
            }
        )
    )
    daily_df = event_days_df.withColumn(
        "days_after", explode(sequence(lit(0), datediff("quiet_until", day)))
    )
    is_event_day = (col("days_after") == 0).cast("int")
    return daily_df.select(
        date_add(day, col("days_after")).alias("calendar_date"),
        (col("placed") * is_event_day).alias("orders_placed"),
        (col("shipped") * is_event_day).alias("orders_shipped"),
        "open_orders",
        "overdue_orders",
        "unshipped_orders",
    )
