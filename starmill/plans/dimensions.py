"""The customer and product dimensions.

Duplicate ERP or category rows fan out into duplicate dimension rows. Until surrogate keys are assigned, duplicates
are tracked only as a count in `copies`, so a heavily duplicated row costs no more than any other.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit
from pyspark.sql.types import StructType

from starmill.functions.codes import coalesce_known
from starmill.operators.frames import COPIES, deduplicate_with_counts
from starmill.operators.numbering import RowNumbering
from starmill.operators.salting import find_hot_keys, fits_one_task
from starmill.schemas import (
    BIGINT,
    CATEGORIES,
    CUSTOMERS,
    DATE,
    DEMOGRAPHICS,
    INT,
    LOCATIONS,
    PRODUCTS,
    TEXT,
    Layer,
    schema,
)

# Mappings from silver column names to dimension column names.
CUSTOMER_COLUMN_MAP = {
    "cst_id": "customer_id",
    "cst_key": "customer_number",
    "cst_firstname": "first_name",
    "cst_lastname": "last_name",
    "cst_material_status": "marital_status",
    "cst_create_date": "create_date",
}
PRODUCT_COLUMN_MAP = {
    "prd_id": "product_id",
    "prd_key": "product_number",
    "prd_nm": "product_name",
    "cat_id": "category_id",
    "prd_cost": "cost",
    "prd_line": "product_line",
    "prd_start_dt": "start_date",
}
CATEGORY_COLUMN_MAP = {
    "cat": "category",
    "subcat": "subcategory",
    "maintenance": "maintenance",
}


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension table definition: its schema, natural key, surrogate key order and row source.

    `key_count` names an optional order line column: the number of matching surrogate keys, or null if none match.
    `cut_depth` is the number of leading `key_order` columns that come from the CRM table, before any join.
    `rows` takes the silver layer and attribute names, and returns those attributes and `copies`, without surrogate keys.
    """

    name: str
    schema: StructType
    natural_key: str
    key_count: str
    key_order: tuple[str, ...]
    cut_depth: int
    rows: Callable[[Layer, Sequence[str]], DataFrame]

    @property
    def columns(self) -> list[str]:
        """The surrogate key, followed by the attributes."""
        return self.schema.fieldNames()

    @property
    def surrogate_key(self) -> str:
        """The name of the surrogate key column."""
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        """All columns except the surrogate key."""
        return self.columns[1:]

    def own(self, columns: Iterable[str]) -> list[str]:
        """Return the subset of `columns` that order lines can get only by joining to this dimension."""
        return [
            name
            for name in columns
            if name in (*self.columns, self.key_count) and name != self.natural_key
        ]

    def numbering(self, attributes: Iterable[str]) -> RowNumbering:
        """Return the row numbering that assigns surrogate keys for the requested `attributes`.

        Sort columns after the last requested one only break ties between identical output rows, so they are omitted.
        """
        requested_cols = {self.natural_key, *attributes}
        depth = max(
            position
            for position, name in enumerate(self.key_order, 1)
            if name in requested_cols
        )
        order_cols = self.key_order[:depth]
        columns = tuple(
            name
            for name in self.attributes
            if name in requested_cols or name in order_cols
        )
        return RowNumbering(
            self.surrogate_key, columns, order_cols, cut_depth=self.cut_depth
        )


def customer_rows(silver: Layer, attributes: Sequence[str]) -> DataFrame:
    """Left-join CRM customers to the ERP tables. The CRM gender takes precedence unless it is unknown.

    Hot customer numbers, including null, are salted across tasks. Both joins use the same shuffle.
    """
    customers_df = silver(CUSTOMERS).withColumnsRenamed(CUSTOMER_COLUMN_MAP)
    customers_df = customers_df.withColumns(
        {"cid": col("customer_number"), COPIES: lit(1)}
    )
    erp_dfs, join_keys = _build_erp_lookups(silver, attributes), ["cid"]
    if not fits_one_task(customers_df) and (
        hot_keys := find_hot_keys(customers_df, join_keys)
    ):
        customers_df = hot_keys.split(customers_df, "salt")
        join_keys = ["cid", "salt"]
        erp_dfs = [hot_keys.replicate(erp_df, "salt") for erp_df in erp_dfs]
    for erp_df in erp_dfs:
        joined_df = customers_df.join(
            erp_df.withColumnRenamed(COPIES, "matches"), join_keys, "left"
        )
        customers_df = joined_df.withColumn(
            COPIES, col(COPIES) * coalesce("matches", lit(1))
        ).drop("matches")
    if "gender" in attributes:
        customers_df = customers_df.withColumn(
            "gender", coalesce_known(col("cst_gndr"), col("gender"))
        )
    return customers_df.select(*attributes, COPIES)


def _build_erp_lookups(silver: Layer, attributes: Sequence[str]) -> list[DataFrame]:
    """Build ERP lookup tables keyed by `cid`, with the requested attributes and `copies`.

    A table that supplies no requested attribute affects the join only through its duplicate ids. If neither table
    supplies any, their duplicates are counted in a single shuffle.
    """
    demog_df = (
        silver(DEMOGRAPHICS)
        .withColumnsRenamed({"bdate": "birthdate", "gen": "gender"})
        .dropna(subset="cid")
    )
    location_df = (
        silver(LOCATIONS).withColumnRenamed("cntry", "country").dropna(subset="cid")
    )
    demog_cols, location_cols = (
        [name for name in attributes if name in df.columns]
        for df in (demog_df, location_df)
    )
    is_duplicate = col(COPIES) > 1
    if demog_cols or location_cols:
        return [
            (
                deduplicate_with_counts(df, ["cid", *cols])
                if cols
                else deduplicate_with_counts(df, ["cid"]).filter(is_duplicate)
            )
            for df, cols in ((demog_df, demog_cols), (location_df, location_cols))
        ]
    ids_df = demog_df.select("cid", lit(True).alias("is_person")).union(
        location_df.select("cid", lit(False))
    )
    copies = greatest(count_if("is_person"), lit(1)) * greatest(
        count_if(~col("is_person")), lit(1)
    )
    return [ids_df.groupBy("cid").agg(copies.alias(COPIES)).filter(is_duplicate)]


def product_rows(silver: Layer, attributes: Sequence[str]) -> DataFrame:
    """Left-join the current product versions (those with a null end date) to their categories."""
    current_df = silver(PRODUCTS).filter(col("prd_end_dt").isNull())
    joined_df = current_df.join(silver(CATEGORIES), col("cat_id") == col("id"), "left")
    return deduplicate_with_counts(
        joined_df.withColumnsRenamed(PRODUCT_COLUMN_MAP | CATEGORY_COLUMN_MAP),
        attributes,
    )


DIM_CUSTOMER = Dimension(
    name="dim_customers",
    schema=schema(
        customer_key=BIGINT,
        customer_id=BIGINT,
        customer_number=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        country=TEXT,
        marital_status=TEXT,
        gender=TEXT,
        birthdate=DATE,
        create_date=DATE,
    ),
    natural_key="customer_id",
    key_count="customer_keys",
    key_order=("customer_id", "country", "gender", "birthdate"),
    cut_depth=1,
    rows=customer_rows,
)

DIM_PRODUCT = Dimension(
    name="dim_products",
    schema=schema(
        product_key=BIGINT,
        product_id=BIGINT,
        product_number=TEXT,
        product_name=TEXT,
        category_id=TEXT,
        category=TEXT,
        subcategory=TEXT,
        maintenance=TEXT,
        cost=INT,
        product_line=TEXT,
        start_date=DATE,
    ),
    natural_key="product_number",
    key_count="product_keys",
    key_order=(
        "start_date",
        "product_number",
        "product_id",
        "product_name",
        "category_id",
        "category",
        "subcategory",
        "maintenance",
        "cost",
        "product_line",
    ),
    cut_depth=5,
    rows=product_rows,
)
