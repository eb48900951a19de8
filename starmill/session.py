"""SparkSession defaults and configuration accessors."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")
Submit = Callable[..., Future]

BROADCAST_LIMIT_SETTING = "spark.starmill.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

SINGLE_TASK_ROW_LIMIT_SETTING = "spark.starmill.rowsForOneTask"
DEFAULT_SINGLE_TASK_ROW_LIMIT = 100_000

# The JVM does not JIT-compile methods above this bytecode size, and interpreting them is much slower.
HUGE_METHOD_LIMIT = 8000

# None of these settings affect results, so every job also runs in an externally created session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.hugeMethodLimit": str(HUGE_METHOD_LIMIT),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library defaults, overridden by `settings`."""
    return (
        SparkSession.builder.appName("starmill")
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which operators use to decide how finely to split hot keys."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size to broadcast, in bytes, or -1 if the session disables broadcasts."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def single_task_row_limit(spark: SparkSession) -> int:
    """Return the maximum measured row count for numbering rows in a single task instead of by range partition."""
    return int(
        spark.conf.get(
            SINGLE_TASK_ROW_LIMIT_SETTING, str(DEFAULT_SINGLE_TASK_ROW_LIMIT)
        )
    )


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Submit]:
    """Yield a function that submits a Spark action and its arguments for asynchronous execution.

    Actions inherit the caller's job group and tags. Unfinished actions are cancelled when the context exits.
    """
    tag = f"starmill-{uuid.uuid4().hex}"

    def run_tagged(action: Callable[..., Result], *args: Any) -> Result:
        spark.sparkContext.addJobTag(tag)
        return action(*args)

    def submit(action: Callable[..., Result], *args: Any) -> Future[Result]:
        return pool.submit(inheritable_thread_target(spark)(run_tagged), action, *args)

    with ThreadPoolExecutor() as pool:
        try:
            yield submit
        finally:
            pool.shutdown(wait=False, cancel_futures=True)
            spark.sparkContext.cancelJobsWithTag(tag)


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not underutilize the cluster."""
    with side_by_side(spark) as submit:
        futures = [submit(action) for action in actions]
        return [future.result() for future in futures]
