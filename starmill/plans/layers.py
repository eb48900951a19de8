"""DataFrame access to the bronze, silver and gold layers, used by all checks and reports."""

from collections.abc import Callable
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from starmill.plans.cleaning import CLEANERS
from starmill.plans.star import StarSchema
from starmill.plans.stored_star import StoredStarSchema
from starmill.schemas import Extract, Layer
from starmill.sources.tables import read_extract

# The default is fixed so that results are reproducible. The CLI passes the current time.
DEFAULT_RUN_TIME = datetime(2025, 1, 1)


class Layers:
    """The raw tables (`bronze`), cleaned tables (`silver`) and star schema (`gold`), as of one run time.

    If `silver` is not given, its tables are derived lazily from bronze. `snapshot` loads persisted dimension and fact
    tables by name; if it is not given, the star schema is derived from silver.
    """

    def __init__(
        self,
        bronze: Layer,
        silver: Layer | None = None,
        snapshot: Callable[[str], DataFrame] | None = None,
        run_time: datetime = DEFAULT_RUN_TIME,
    ):
        self.run_time = run_time
        self.silver_is_stored = silver is not None
        self.bronze: Layer = cache(bronze)
        self.silver: Layer = cache(silver or self._clean)
        self.gold = (
            StoredStarSchema(self.silver, snapshot)
            if snapshot
            else StarSchema(self.silver)
        )

    def _clean(self, extract: Extract) -> DataFrame:
        return CLEANERS[extract](self.bronze(extract), self.run_time)


Source = str | Layers


def open_layers(
    spark: SparkSession, source: Source, run_time: datetime = DEFAULT_RUN_TIME
) -> Layers:
    """Open the layers over a folder of typed extracts. An existing `Layers`, e.g. a warehouse's, is returned as is."""
    if isinstance(source, Layers):
        return source
    return Layers(
        lambda extract: read_extract(spark, source, extract), run_time=run_time
    )
