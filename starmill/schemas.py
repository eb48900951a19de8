"""Schemas for the six source extracts. The sources have no key constraints, so every column is nullable."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

LOAD_TIME_COLUMN = "dwh_create_date"


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def add_load_time_field(columns: StructType) -> StructType:
    """Return `columns` with the load timestamp field appended."""
    return schema(columns, **{LOAD_TIME_COLUMN: TIMESTAMP})


@dataclass(frozen=True, eq=False)
class Extract:
    """Definition of a source extract: its table name, source file name and schema.

    `clean_columns` is set only when cleaning changes the schema.
    """

    table: str
    file_name: str
    columns: StructType
    clean_columns: StructType | None = None
    stamp_raw: bool = False

    @property
    def raw_schema(self) -> StructType:
        """The schema of the bronze table."""
        return add_load_time_field(self.columns) if self.stamp_raw else self.columns

    @property
    def clean_schema(self) -> StructType:
        """The schema of the silver table."""
        return add_load_time_field(self.clean_columns or self.columns)


# Maps an extract to its DataFrame in the bronze or silver layer.
Layer = Callable[[Extract], DataFrame]

CUSTOMERS = Extract(
    table="crm_cust_info",
    file_name="cust_info.csv",
    columns=schema(
        cst_id=BIGINT,
        cst_key=TEXT,
        cst_firstname=TEXT,
        cst_lastname=TEXT,
        cst_material_status=TEXT,
        cst_gndr=TEXT,
        cst_create_date=DATE,
    ),
    stamp_raw=True,
)

PRODUCTS = Extract(
    table="crm_prd_info",
    file_name="prd_info.csv",
    columns=schema(
        prd_id=BIGINT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=TIMESTAMP,
        prd_end_dt=TIMESTAMP,
    ),
    clean_columns=schema(
        prd_id=BIGINT,
        cat_id=TEXT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=DATE,
        prd_end_dt=DATE,
    ),
)

SALES = Extract(
    table="crm_sales_details",
    file_name="sales_details.csv",
    columns=schema(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=INT,
        sls_ship_dt=INT,
        sls_due_dt=INT,
        sls_sales=INT,
        sls_quantity=INT,
        sls_price=INT,
    ),
    clean_columns=schema(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=DATE,
        sls_ship_dt=DATE,
        sls_due_dt=DATE,
        sls_sales=BIGINT,
        sls_quantity=INT,
        sls_price=BIGINT,
    ),
)

DEMOGRAPHICS = Extract(
    table="erp_cust_az12",
    file_name="CUST_AZ12.csv",
    columns=schema(cid=TEXT, bdate=DATE, gen=TEXT),
)

LOCATIONS = Extract(
    table="erp_loc_a101",
    file_name="LOC_A101.csv",
    columns=schema(cid=TEXT, cntry=TEXT),
)

CATEGORIES = Extract(
    table="erp_px_cat_giv2",
    file_name="PX_CAT_G1V2.csv",
    columns=schema(id=TEXT, cat=TEXT, subcat=TEXT, maintenance=TEXT),
)

# Load order: CRM extracts first, then ERP extracts.
EXTRACTS = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)
