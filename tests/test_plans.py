"""Query plan tests: minimal scans, shuffles and row numbering, skew handling, and recovery from executor loss."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starmill.analytics import breakdowns, measures, rankings
from starmill.jobs import exports, loads
from starmill.operators.lookup import Lookup
from starmill.plans import silver
from starmill.plans.dimensions import DIM_CUSTOMER
from starmill.plans.layers import Layers, open_layers
from starmill.quality import duplicates
from starmill.quality.report import quality_report, reconcile_layers
from starmill.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, SALES
from starmill.session import BROADCAST_LIMIT_SETTING
from starmill.storage.scratch import checkpoint
from tests.support import (
    NO_COALESCE_SETTINGS,
    assert_matches_sql,
    largest_partition_share,
    get_physical_plan,
    settings,
    count_shuffled_rows,
    write_tables,
)

# Disable AQE partition splitting and coalescing. Eight salts hashed into only eight partitions would often collide.
NO_SKEW_JOIN_SETTINGS = {
    **NO_COALESCE_SETTINGS,
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.shuffle.partitions": "40",
}


def populate_silver_table(warehouse, extract, num_rows, **column_exprs):
    """Overwrite a silver table with `num_rows` rows built from SQL expressions over `id`. Other columns are null."""
    df = warehouse.spark.range(0, num_rows, 1, 8).withColumns(
        {name: lit(None) for name in extract.clean_schema.names}
    )
    warehouse.silver(extract).replace(
        df.withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})
    )


def get_scanned_columns(df):
    """Return the names of all columns read by file scans in the physical plan."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize(
    "table",
    [
        silver.silver_sales,
        silver.silver_demographics,
        silver.silver_locations,
        silver.silver_categories,
    ],
)
def test_row_level_cleaning_has_no_shuffle(spark, sample_dir, table):
    assert "Exchange" not in get_physical_plan(table(spark, sample_dir))


def test_customer_deduplication_aggregates_before_single_shuffle(spark, sample_dir):
    _, before_shuffle = get_physical_plan(
        silver.silver_customers(spark, sample_dir)
    ).split("Exchange")
    assert "partial_max" in before_shuffle


def test_order_date_range_scans_only_order_date_column(spark, sample_dir):
    assert get_scanned_columns(measures.order_date_range(spark, sample_dir)) == {
        "sls_order_dt"
    }


def test_breakdown_prunes_unused_columns(spark, sample_dir):
    scanned_columns = get_scanned_columns(
        breakdowns.customers_by_country(spark, sample_dir)
    )
    assert scanned_columns == {"cst_id", "cst_key", "cst_create_date", "cid", "cntry"}


def test_spot_check_uses_predicate_pushdown(spark, sample_dir):
    assert "EqualTo(cst_id,7)" in get_physical_plan(
        duplicates.customer_spot_check(spark, sample_dir, customer_id=7)
    )


def test_top_n_avoids_global_sort(spark, sample_dir):
    plan = get_physical_plan(rankings.top_customers(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize("table", [duplicates.customer_record_history])
def test_large_table_numbering_avoids_single_partition(
    spark, sample_dir, as_if_large, table
):
    plan_lines = get_physical_plan(table(spark, sample_dir)).splitlines()
    assert not any(
        "SinglePartition" in line and ":" not in line.partition("+-")[0]
        for line in plan_lines
    )
    assert any(
        "Exchange hashpartitioning" in line and "row_range" in line
        for line in plan_lines
    )


@pytest.mark.parametrize(("shared", "copies"), [("0", 4), ("NULL", 1)])
@pytest.mark.parametrize("attributes", [[], ["country"], ["gender", "birthdate"]])
def test_skewed_customer_number_is_distributed_across_partitions(
    spark, as_if_large, attributes, shared, copies
):
    ids = spark.range(0, 40_000, 1, 8)
    erp = ids.filter("id < 200").select((col("id") % 100).cast("string").alias("cid"))
    tables = {
        CUSTOMERS: ids.selectExpr(
            "id AS cst_id",
            f"string(if(id < 100, id, {shared})) AS cst_key",
            "'n/a' cst_gndr",
        ),
        DEMOGRAPHICS: erp.selectExpr(
            "cid", "date_from_unix_date(int(cid)) AS bdate", "reverse(cid) AS gen"
        ),
        LOCATIONS: erp.selectExpr("cid", "reverse(cid) AS cntry"),
    }
    with settings(spark, NO_SKEW_JOIN_SETTINGS):
        df = checkpoint(DIM_CUSTOMER.rows(tables.get, ["customer_id", *attributes]))
    assert [row.copies for row in sorted(df.collect())] == [4] * 100 + [copies] * 39_900
    assert largest_partition_share(df) < 0.4


def test_total_sales_shuffles_only_rows_with_duplicate_dimension_keys(
    spark, larger_dir, as_if_large, monkeypatch
):
    join_inputs, original_join = [], Lookup.join
    monkeypatch.setattr(
        Lookup,
        "join",
        lambda lookup, df, **kwargs: join_inputs.append(df)
        or original_join(lookup, df, **kwargs),
    )
    assert_matches_sql(
        measures.total_sales(spark, larger_dir), larger_dir, "total_sales"
    )
    assert (
        0
        < max(df.count() for df in join_inputs)
        < silver.silver_sales(spark, larger_dir).count() / 50
    )


def test_export_shuffles_most_rows_once_when_dimensions_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    sales = [
        (
            f"O{n}",
            f"P{n % 5 if n % 20 else n // 20}",
            n % 1100,
            *[20240115] * 3,
            2,
            1,
            2,
        )
        for n in range(10_000)
    ]
    folder = write_tables(
        tmp_path,
        crm_cust_info=[(n, f"K{n}", None, None, "S", "F", None) for n in range(1000)],
        crm_prd_info=[
            (n, f"AA-B{n // 300}-P{n % 300}", f"P{n}", n, "R", None, None)
            for n in range(301)
        ],
        crm_sales_details=sales,
    )
    exported_dfs = []
    original_export = exports.export_parquet
    monkeypatch.setattr(
        exports,
        "export_parquet",
        lambda df, path: exported_dfs.append(df) or original_export(df, path),
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: "5000"}):
        assert_matches_sql(
            exports.export_dashboard_sales(spark, folder),
            folder,
            "export_dashboard_sales",
        )
        assert count_shuffled_rows(*exported_dfs) < 1.5 * len(sales)


@pytest.mark.parametrize(
    ("query", "passes"),
    [(measures.total_sales, 1), (quality_report, 4), (reconcile_layers, 4)],
)
def test_sales_scan_count(spark, sample_dir, as_if_large, query, passes):
    read_bronze = open_layers(spark, sample_dir).bronze
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_sales = read_bronze(SALES).mapInArrow(count_rows, SALES.columns)
    query(
        spark,
        Layers(
            lambda extract: (
                instrumented_sales if extract is SALES else read_bronze(extract)
            )
        ),
    ).collect()
    assert rows_read.value == passes * read_bronze(SALES).count()


@pytest.mark.parametrize(
    "table", [silver.silver_products, duplicates.customer_record_history]
)
def test_lost_shuffle_output_is_recomputed_with_the_same_result(
    spark, odd_dir, as_if_large, table
):
    result = table(spark, odd_dir)
    result.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert (
        spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    ), "nothing may live only on an executor"
    assert_matches_sql(result, odd_dir, table.__name__)
