"""Export datasets for BI tools to a fixed path: the `current` subfolder of the export folder.

Each export is written to a staging folder and renamed to `current` only once it is complete. The previous export is
archived under an underscore-prefixed name, which Spark readers ignore.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from starmill.plans.gold import dim_products
from starmill.plans.layers import Source, open_layers
from starmill.storage.files import Folder
from starmill.storage.scratch import new_scratch_path

CURRENT = "current"
UNFINISHED = "_unfinished-"
EARLIER = "_earlier-"

# UTF-8 CSV with a header, ISO dates, NULL as the null marker and RFC 4180 quoting.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "NULL",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

DASHBOARD_COLUMNS = (
    "order_number",
    "order_date",
    "product_key",
    "customer_key",
    "sales_amount",
    "quantity",
    "price",
    "product_name",
    "category",
    "subcategory",
    "product_line",
    "cost",
    "country",
    "gender",
    "marital_status",
    "birthdate",
)


def export_csv(rows: DataFrame, folder: str) -> str:
    """Export a DataFrame as CSV, replacing any previous export in `folder`, and return the output path."""
    return _export(rows, folder, "csv", **CSV_OPTIONS)


def export_parquet(rows: DataFrame, folder: str) -> str:
    """Export a DataFrame as Parquet, replacing any previous export in `folder`, and return the output path."""
    return _export(rows, folder, "parquet")


def superseded_exports(spark: SparkSession, path: str) -> list[str]:
    """List the paths of archived and failed exports in a folder. Do not call while an export is in progress."""
    folder = Folder(spark, path)
    return [
        f"{folder.path}/{name}"
        for name in folder.names()
        if name.startswith((EARLIER, UNFINISHED))
    ]


def export_dim_products(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Export the product dimension as CSV and read it back."""
    products_df = dim_products(spark, source)
    path = export_csv(products_df, folder or new_scratch_path(spark, "products"))
    return spark.read.load(path, "csv", products_df.schema, **CSV_OPTIONS)


def export_dashboard_sales(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Export the sales fact as Parquet, denormalized with product and customer attributes, and read it back."""
    sales_df = (
        open_layers(spark, source)
        .gold.lines(*DASHBOARD_COLUMNS)
        .select(*DASHBOARD_COLUMNS)
    )
    return spark.read.schema(sales_df.schema).parquet(
        export_parquet(sales_df, folder or new_scratch_path(spark, "dashboard"))
    )


def _export(rows: DataFrame, path: str, file_format: str, **options: str) -> str:
    folder = Folder(rows.sparkSession, path)
    export_id = uuid.uuid4().hex[:12]
    rows.write.options(**options).save(
        f"{folder.path}/{UNFINISHED}{export_id}", file_format
    )
    if folder.holds(CURRENT):
        folder.rename(CURRENT, EARLIER + export_id)
    folder.rename(UNFINISHED + export_id, CURRENT)
    return f"{folder.path}/{CURRENT}"
