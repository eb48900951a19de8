"""Load the tables of one layer, stopping at the first failure, and record the results in the load log.

All tables are staged concurrently so that small tables do not leave the cluster idle. Staged data is invisible to
readers until it is committed. Commits run strictly in load order, and no further table is committed after a failure.
"""

import logging
import time
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from starmill.operators.frames import create_small_df
from starmill.schemas import (
    BIGINT,
    DOUBLE,
    EXTRACTS,
    INT,
    TEXT,
    TIMESTAMP,
    Extract,
    schema,
)
from starmill.session import Submit, side_by_side
from starmill.storage.warehouse import CONTROL_NAMESPACE, Table, Warehouse

logger = logging.getLogger(__name__)

LOADED = "loaded"
FAILED = "failed"
SKIPPED = "skipped"

LOG_SCHEMA = schema(
    run_time=TIMESTAMP,
    layer=TEXT,
    step=INT,
    table_name=TEXT,
    status=TEXT,
    rows_read=BIGINT,
    rows_written=BIGINT,
    rows_rejected=BIGINT,
    seconds=DOUBLE,
    batch_seconds=DOUBLE,
    error_code=TEXT,
    error=TEXT,
)


class LoadFailed(RuntimeError):
    """Raised when a table in a layer fails to load."""


@dataclass(frozen=True)
class StagedWrite:
    """The uncommitted output of a load step: the staged segments for each table, and the row counts."""

    commits: list[tuple[Table, list[str]]]
    rows_read: int
    rows_written: int
    rows_rejected: int = 0

    def commit(self) -> None:
        """Commit the staged segments to their tables."""
        for table, segments in self.commits:
            table.commit(segments)


@dataclass(frozen=True)
class StepResult:
    """The status and metrics of a single table load."""

    table_name: str
    status: str
    rows_read: int = 0
    rows_written: int = 0
    rows_rejected: int = 0
    seconds: float = 0.0
    error_code: str | None = None
    error: str | None = None


@dataclass(frozen=True)
class LoadRun:
    """The ordered step results of a layer load, and the corresponding load log rows."""

    layer: str
    steps: list[StepResult]
    log: DataFrame

    def raise_on_failure(self) -> None:
        """Raise LoadFailed if a step failed."""
        for step in self.steps:
            if step.status == FAILED:
                raise LoadFailed(
                    f"{self.layer}.{step.table_name} failed with {step.error_code}: {step.error}"
                )


ReadFn = Callable[[Extract], DataFrame]
StageFn = Callable[[Extract, DataFrame], StagedWrite]
WriteFuture = Future[tuple[StagedWrite, float]]


def load_log(warehouse: Warehouse) -> Table:
    """Return the log table that records all loads."""
    return warehouse.table(CONTROL_NAMESPACE, "load_log", LOG_SCHEMA)


def load_layer(
    warehouse: Warehouse,
    layer: str,
    run_time: datetime,
    read_fn: ReadFn,
    stage_fn: StageFn,
) -> LoadRun:
    """Read each extract with `read_fn`, stage it with `stage_fn` and commit it. If one fails, skip the rest.

    All six tables end up registered in the catalog, with either their old or new data.
    """
    batch_start = time.monotonic()
    steps = []
    with side_by_side(warehouse.spark) as submit:
        for extract, write_future in dict(
            _start_writes(submit, read_fn, stage_fn)
        ).items():
            step = _finish_step(extract, write_future, batch_start)
            steps.append(step)
            if step.status == FAILED:
                logger.error(
                    "%s.%s failed with %s: %s",
                    layer,
                    extract.table,
                    step.error_code,
                    step.error,
                )
                break
            logger.info(
                "%s.%s loaded: %d rows in %.1f s",
                layer,
                extract.table,
                step.rows_written,
                step.seconds,
            )

    steps += [StepResult(extract.table, SKIPPED) for extract in EXTRACTS[len(steps) :]]
    for extract, step in zip(EXTRACTS, steps, strict=True):
        if step.status != LOADED:
            warehouse.extract_table(layer, extract).register()

    batch_metadata = {
        "run_time": run_time,
        "layer": layer,
        "batch_seconds": time.monotonic() - batch_start,
    }
    logger.info("%s load took %.1f s", layer, batch_metadata["batch_seconds"])
    log_entries = [
        {**batch_metadata, "step": step_number, **asdict(step)}
        for step_number, step in enumerate(steps, 1)
    ]
    log_df = create_small_df(warehouse.spark, log_entries, LOG_SCHEMA)
    load_log(warehouse).append(log_df.coalesce(1))
    return LoadRun(layer, steps, log_df)


def _start_writes(
    submit: Submit, read_fn: ReadFn, stage_fn: StageFn
) -> Iterator[tuple[Extract, WriteFuture]]:
    """Submit the staging writes in load order, stopping after the first source that cannot be opened."""

    def stage_extract(
        extract: Extract, read_future: Future[DataFrame]
    ) -> tuple[StagedWrite, float]:
        start_time = time.monotonic()
        return stage_fn(extract, read_future.result()), time.monotonic() - start_time

    for extract in EXTRACTS:
        read_future = submit(read_fn, extract)
        yield extract, submit(stage_extract, extract, read_future)
        if read_future.exception() is not None:
            return


def _finish_step(
    extract: Extract, write_future: WriteFuture, batch_start: float
) -> StepResult:
    try:
        staged, seconds = write_future.result()
        staged.commit()
    except Exception as error:
        code = (
            error.getCondition() if isinstance(error, PySparkException) else None
        ) or type(error).__name__
        return StepResult(
            extract.table,
            FAILED,
            seconds=time.monotonic() - batch_start,
            error_code=code,
            error=str(error),
        )
    return StepResult(
        extract.table,
        LOADED,
        staged.rows_read,
        staged.rows_written,
        staged.rows_rejected,
        seconds,
    )
