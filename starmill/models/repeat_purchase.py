"""Repeat-purchase propensity: the probability that each customer orders again within a year."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log,
    log1p,
    when,
)

from starmill.functions.dates import date_literal
from starmill.operators.logistic import fit_logistic, predict_probability
from starmill.plans.layers import Source, open_layers
from starmill.storage.scratch import checkpoint

HORIZON_MONTHS = 12
# Training examples are customer snapshots taken this many months before the cutoff.
SNAPSHOT_AGES = (1, 3, 6, 9, 12, 18, 24)

# Prior weights: repeat purchases are more likely for recent and frequent buyers, and over longer horizons.
DEFAULT_WEIGHTS = {"idleness": -2.0, "frequency": 0.5, "wait": 1.0}
L2_PENALTY = 10.0


def repeat_purchase_scores(
    spark: SparkSession, source: Source, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Return the one-year repeat-purchase probability and actual outcome per customer who ordered before `cutoff`.

    A logistic regression is trained on point-in-time customer snapshots. Labels are censored at the cutoff to prevent
    leakage from later orders, and the shortened horizon is a feature, so a short history still provides training data.
    With few examples, regularization keeps the model close to a ranking by recency and frequency.
    """
    features = _features()
    orders = open_layers(spark, source).gold.customer_orders()
    snapshots = checkpoint(
        _snapshots(orders, date_literal(cutoff)).withColumns(features)
    )
    prior_weights = [DEFAULT_WEIGHTS.get(name, 0.0) for name in features]
    weights = fit_logistic(
        snapshots.filter("age > 0"),
        list(features),
        "bought_again",
        prior_weights,
        L2_PENALTY,
    )
    score = predict_probability(list(features), weights).alias("score")
    return snapshots.filter("age = 0").select(
        "customer_key", "past_orders", "last_order_date", "bought_again", score
    )


def _snapshots(orders: DataFrame, cutoff: Column) -> DataFrame:
    """Aggregate orders per customer as of `age` months before the cutoff, labeling repeat purchases in the horizon."""
    order_date = col("order_date")
    age = col("age")
    as_of = col("as_of")
    horizon = when(age.between(1, HORIZON_MONTHS), age).otherwise(HORIZON_MONTHS)
    past_order_date = when(order_date < as_of, order_date)
    return (
        orders.withColumn("age", explode(lit([0, *SNAPSHOT_AGES])))
        .withColumns({"as_of": add_months(cutoff, -age), "horizon": horizon})
        .groupBy("customer_key", "age", "as_of", "horizon")
        .agg(
            count(past_order_date).alias("past_orders"),
            count_if(past_order_date >= add_months(as_of, -HORIZON_MONTHS)).alias(
                "recent_orders"
            ),
            F.min(past_order_date).alias("first_order_date"),
            F.max(past_order_date).alias("last_order_date"),
            bool_or(
                (order_date >= as_of) & (order_date < add_months(as_of, col("horizon")))
            ).alias("bought_again"),
        )
        .filter(col("past_orders") > 0)
    )


def _features() -> dict[str, Column]:
    recency_years = datediff("as_of", "last_order_date") / 365
    tenure_years = datediff("as_of", "first_order_date") / 365
    orders_per_year = col("past_orders") / (tenure_years - recency_years + 1)
    return {
        "constant": lit(1.0),
        "idleness": log1p(recency_years),
        "tenure": log1p(tenure_years),
        "frequency": log("past_orders"),
        "recent_frequency": log1p("recent_orders"),
        # Expected number of orders since the last purchase, at the customer's historical order rate.
        "missed_orders": log1p(orders_per_year * recency_years),
        "wait": log(col("horizon") / HORIZON_MONTHS),
    }
