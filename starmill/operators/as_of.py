"""As-of join: match each row to the version in effect on its date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last_day, lead, row_number

from starmill.functions.dates import month_start
from starmill.operators.latest import latest_per_key
from starmill.operators.lookup import Lookup
from starmill.storage.scratch import checkpoint_and_measure

LONG_HISTORY_THRESHOLD = 128


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    day: str,
    start: str,
    tie_breakers: Sequence[str],
    long_history: int = LONG_HISTORY_THRESHOLD,
) -> DataFrame:
    """Left-join each row to the version of its key with the latest `start` date on or before its `day`.

    Versions with the same start date are deduplicated, keeping the greatest by `tie_breakers`. No input row is dropped
    or duplicated.

    Each row is compared with the validity periods of its key. If any key has more than `long_history` periods, they
    are first bucketed by the months present in `df`, which leaves at most 31 comparisons per row.
    """
    daily_versions = latest_per_key(
        versions.dropna(subset=[key, start]), [key, start], tie_breakers
    )
    history_window = Window.partitionBy(key).orderBy(start)
    periods, metrics = checkpoint_and_measure(
        daily_versions.withColumns(
            {
                "_next_start": lead(start).over(history_window),
                "_place": row_number().over(history_window),
            }
        ),
        longest=F.max("_place"),
    )
    periods = periods.drop("_place")

    def overlaps(range_start: Column, range_end: Column) -> Column:
        return (col(start) <= range_end) & (
            col("_next_start").isNull() | (col("_next_start") > range_start)
        )

    join_keys = [key]
    if (metrics["longest"] or 0) > long_history:
        join_keys.append("_month")
        df = df.withColumn("_month", month_start(day))
        key_months = df.select(*join_keys).distinct()
        periods = key_months.join(periods, key).filter(
            overlaps(col("_month"), last_day("_month"))
        )
    return (
        Lookup(periods, *join_keys)
        .join(df, condition=overlaps(col(day), col(day)))
        .drop("_next_start", "_month")
    )
