"""Materialize the star schema for read-heavy warehouses.

The gold views assign surrogate keys and join the order lines on every read. A snapshot does this once and stores the
result in tables alongside the views. Reports use the snapshot automatically until a silver table changes; SQL and BI
users must query its tables explicitly.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmill.jobs.loads import refresh_silver
from starmill.operators.lookup import Lookup, join_lookups
from starmill.plans.dimensions import DIM_CUSTOMER, DIM_PRODUCT, Dimension
from starmill.plans.layers import DEFAULT_RUN_TIME, Source, open_layers
from starmill.plans.star import FACT_NAME
from starmill.session import run_in_parallel
from starmill.storage.warehouse import Warehouse, given_or_scratch


def refresh_star_snapshots(warehouse: Warehouse) -> None:
    """Rebuild the snapshots of both dimensions and the sales fact, unless they are up to date.

    Surrogate keys shift when dimension rows are added, so the fact reads its keys from the staged dimension files,
    and no table is committed until all three are staged.
    """
    if warehouse.snapshot_is_current():
        return
    silver_state = warehouse.silver_state()
    gold = warehouse.layers().gold

    def stage_dimension(dimension: Dimension) -> tuple[str, list[str], Lookup]:
        table = warehouse.snapshot(dimension.name)
        segments = table.stage(gold.keyed(dimension, *dimension.columns))
        keys_df = table.read_segments(segments).select(
            dimension.natural_key, dimension.surrogate_key
        )
        return dimension.name, segments, Lookup(keys_df, dimension.natural_key)

    staged_segments, lookups = {}, []
    for name, segments, key_lookup in run_in_parallel(
        warehouse.spark,
        (partial(stage_dimension, dim) for dim in (DIM_PRODUCT, DIM_CUSTOMER)),
    ):
        staged_segments[name] = segments
        lookups.append(key_lookup)
    staged_segments[FACT_NAME] = warehouse.snapshot(FACT_NAME).stage(
        join_lookups(gold.sales, lookups)
    )

    for name, segments in staged_segments.items():
        warehouse.snapshot(name).commit(segments)
    warehouse.record_snapshot(silver_state)


def snapshot_star(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Refresh silver from the bronze tables of `source`, materialize the star schema, and return the fact snapshot."""
    with given_or_scratch(spark, warehouse) as warehouse:
        refresh_silver(
            warehouse, open_layers(spark, source, run_time)
        ).raise_on_failure()
        refresh_star_snapshots(warehouse)
        return warehouse.snapshot(FACT_NAME).read()
