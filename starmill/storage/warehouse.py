"""Warehouse tables stored under one root directory and registered in the Spark catalog."""

import os.path
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starmill.plans.layers import DEFAULT_RUN_TIME, Layers
from starmill.plans.stored_star import STAR_SCHEMAS
from starmill.schemas import EXTRACTS, Extract
from starmill.storage.dataset import Dataset, Version, superseded
from starmill.storage.files import Folder
from starmill.storage.scratch import new_scratch_path

BRONZE, SILVER, GOLD = LAYERS = ("bronze", "silver", "gold")

# Load logs, rejected lines and other operational metadata are kept separate from the three layers.
CONTROL_NAMESPACE = "control"

# On-demand outputs are also kept separate: the latest star schema snapshot, the star schema with stable surrogate
# keys, order lines that passed all checks, and additional views.
SNAPSHOTS, STABLE, TRUSTED, MARTS = ON_REQUEST = (
    "snapshots",
    "stable",
    "trusted",
    "marts",
)

# Holds an empty marker file for each combination of silver table versions with a completed snapshot.
SNAPSHOT_RECORDS = "_snapshots"


class WarehouseNotLoadedError(RuntimeError):
    """Raised when attempting to read a warehouse that has no tables."""


@dataclass(frozen=True, kw_only=True)
class Table(Dataset):
    """A dataset whose catalog entry is updated on every commit."""

    name: str

    def commit(
        self,
        segments: Iterable[str],
        batch_id: int | None = None,
        base: Version | None = None,
    ) -> None:
        """Commit `segments` and update the catalog so that SQL readers see the new version."""
        super().commit(segments, batch_id, base)
        self.register()

    def register(self) -> None:
        """Atomically point the catalog entry at the current segments, or drop and recreate it if the schema differs."""
        catalog_schema = self._declared_schema()
        location = _quote_sql_string(_paths_to_glob(self.locations()))
        if catalog_schema != self.schema:
            columns_ddl = ", ".join(
                f"{column.name} {column.dataType.simpleString()}"
                for column in self.schema
            )
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
            self.spark.sql(
                f"CREATE TABLE {self.name} ({columns_ddl}) USING {self.format} LOCATION {location}"
            )
        else:
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {location}")

    def _declared_schema(self) -> StructType | None:
        """Return the table's schema from the catalog, or None if it is not registered.

        Warehouse tables are always external. A managed table has another owner, and dropping it would delete its files.
        """
        if not self.spark.catalog.tableExists(self.name):
            return None
        if self.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
            raise RuntimeError(
                f"{self.name} is not an external table; give the warehouse another prefix"
            )
        return self.spark.table(self.name).schema


class Warehouse:
    """Exposes the layers under `root` as the catalog namespaces `<prefix>bronze`, `<prefix>silver` and `<prefix>gold`.

    These and `control` are created on initialization if missing. Other namespaces are created on first use.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = Folder(spark, root).path
        self.prefix = prefix
        self.namespaces: dict[str, str] = {}
        for layer in (*LAYERS, CONTROL_NAMESPACE):
            self.namespace(layer)

    def namespace(self, layer: str) -> str:
        """Return the catalog namespace for a layer, creating it if needed."""
        if layer not in self.namespaces:
            # Keep the namespace directory separate from table data, because dropping the namespace deletes it.
            location = _quote_sql_string(f"{self.root}/_namespaces/{layer}")
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self.prefix}{layer} LOCATION {location}"
            )
            self.namespaces[layer] = f"{self.prefix}{layer}"
        return self.namespaces[layer]

    def name(self, layer: str, table: str) -> str:
        """Return the qualified catalog name of a table or view."""
        return f"{self.namespace(layer)}.{table}"

    def table(self, layer: str, table: str, table_schema: StructType) -> Table:
        """Return a handle to a table in the given layer."""
        return Table(
            self.spark,
            f"{self.root}/{layer}/{table}",
            table_schema,
            name=self.name(layer, table),
        )

    def bronze(self, extract: Extract) -> Table:
        """Return the bronze (raw) table for an extract."""
        return self.table(BRONZE, extract.table, extract.raw_schema)

    def silver(self, extract: Extract) -> Table:
        """Return the silver (cleaned) table for an extract."""
        return self.table(SILVER, extract.table, extract.clean_schema)

    def extract_table(self, layer: str, extract: Extract) -> Table:
        """Return an extract's table in the bronze or silver layer."""
        return {BRONZE: self.bronze, SILVER: self.silver}[layer](extract)

    def require_loaded(self) -> None:
        """Raise WarehouseNotLoadedError if nothing was ever loaded, so a mistyped path is not read as empty tables."""
        if not any(
            get_table(extract).exists()
            for get_table in (self.silver, self.bronze)
            for extract in EXTRACTS
        ):
            raise WarehouseNotLoadedError(f"Nothing was loaded into {self.root}")

    def publish_view(self, view: str, query: str, layer: str = GOLD) -> None:
        """Create or replace a view over `query` without materializing it."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, view)} AS {query}")

    def snapshot(self, view: str) -> Table:
        """Return the table that stores the latest snapshot of a gold view."""
        return self.table(SNAPSHOTS, view, STAR_SCHEMAS[view])

    def silver_state(self) -> str:
        """Return an identifier for the current silver table versions. Every silver commit yields a new, unique one."""
        return "-".join(
            str(self.silver(extract).current().number) for extract in EXTRACTS
        )

    def record_snapshot(self, silver_state: str) -> None:
        """Write a completion marker for the snapshot built from `silver_state`."""
        Folder(self.spark, f"{self.root}/{SNAPSHOT_RECORDS}").create_text(
            silver_state, ""
        )

    def snapshot_is_current(self) -> bool:
        """Return whether the snapshot was built from the current silver table versions."""
        root = Folder(self.spark, self.root)
        return root.holds(SNAPSHOT_RECORDS) and root.holds(
            f"{SNAPSHOT_RECORDS}/{self.silver_state()}"
        )

    def layers(self, run_time: datetime = DEFAULT_RUN_TIME) -> Layers:
        """Return the stored layers as a source for checks and reports. The snapshot is used only if it is current."""
        return Layers(
            bronze=lambda extract: self.bronze(extract)
            .read()
            .select(*extract.columns.names),
            silver=lambda extract: self.silver(extract).read(),
            snapshot=(
                (lambda view: self.snapshot(view).read())
                if self.snapshot_is_current()
                else None
            ),
            run_time=run_time,
        )

    def superseded(self) -> list[str]:
        """List directories left by superseded or failed writes, which a retention policy may remove."""
        layers = [
            Folder(self.spark, f"{self.root}/{layer}")
            for layer in (*LAYERS, CONTROL_NAMESPACE, *ON_REQUEST)
        ]
        return superseded(
            self.spark,
            [f"{layer.path}/{table}" for layer in layers for table in layer.names()],
        )


@contextmanager
def given_or_scratch(
    spark: SparkSession, warehouse: Warehouse | None
) -> Iterator[Warehouse]:
    """Yield `warehouse`, or a temporary warehouse for a trial run if it is None.

    The temporary warehouse is stored in the shared checkpoint directory, and its namespaces are dropped on exit.
    """
    if warehouse is not None:
        yield warehouse
        return
    temp_warehouse = Warehouse(
        spark,
        new_scratch_path(spark, "warehouse"),
        prefix=f"trial_{uuid.uuid4().hex[:12]}_",
    )
    try:
        yield temp_warehouse
    finally:
        for namespace in temp_warehouse.namespaces.values():
            spark.sql(f"DROP NAMESPACE {namespace} CASCADE")


def _paths_to_glob(paths: list[str]) -> str:
    """Combine paths into a glob such as `table/{first,second}`, since a catalog entry has only one location."""
    if len(paths) == 1:
        return paths[0]
    parent = os.path.commonprefix(paths).rpartition("/")[0]
    return f"{parent}/{{{','.join(path.removeprefix(f'{parent}/') for path in paths)}}}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
