"""Helpers for running Python functions over Arrow batches on the executors."""

import io
import sys
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, from_json, lit
from pyspark.sql.pandas.types import from_arrow_schema

import starmill
from starmill.llm.words import SLICE_BYTES, slice_by_bytes
from starmill.storage.files import Folder
from starmill.storage.scratch import new_scratch_path

LIBRARY_ARCHIVE = "starmill-library.zip"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "8000000"
TUPLE_BATCH_SIZE = 256

Batches = Iterator[pa.RecordBatch]

_library_upload_lock = threading.Lock()


def prepare_executors(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so it does not have to be installed there.

    Also cap the Arrow batch size unless already configured, since each batch is held in both the JVM and Python.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    with _library_upload_lock:
        if not any(
            path.endswith(LIBRARY_ARCHIVE) for path in spark.sparkContext.listFiles
        ):
            folder = Folder(spark, new_scratch_path(spark, "library"))
            folder.create(LIBRARY_ARCHIVE, _zip_library())
            spark.sparkContext.addPyFile(f"{folder.path}/{LIBRARY_ARCHIVE}")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition. Its output batches must match `schema`."""
    prepare_executors(df.sparkSession)
    return df.mapInArrow(
        lambda batches: _release_memory_after(func(batches)), from_arrow_schema(schema)
    )


def to_tuples(batches: Batches) -> Iterator[tuple]:
    """Yield rows as tuples, converting at most `TUPLE_BATCH_SIZE` rows to Python objects at a time."""
    for batch in batches:
        for start in range(0, len(batch), TUPLE_BATCH_SIZE):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, TUPLE_BATCH_SIZE).columns
                ),
                strict=True,
            )


def from_tuples(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    """Buffer tuples into record batches, flushing whenever the estimated size reaches `SLICE_BYTES`."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        if (buffer_bytes := buffer_bytes + sum(map(sys.getsizeof, row))) >= SLICE_BYTES:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer, strict=True)), schema)


def apply_text_udf(
    spark: SparkSession,
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply the vectorised `func` to `text` as a scalar Arrow UDF, broadcasting it with any model it is bound to."""
    prepare_executors(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    @arrow_udf(return_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        results = (
            [broadcast_func.value(texts[chunk]) for chunk in slice_by_bytes(texts)]
            for texts in batches
        )
        return _release_memory_after(map(pa.concat_arrays, results))

    # Mark as nondeterministic, or Spark would inline the UDF into every filter on its result and evaluate it twice.
    return text_udf.asNondeterministic()(text)


def long_array(values: Iterable[int]) -> Column:
    """Build a constant `array<bigint>` column, sending the values to the JVM in one call regardless of length."""
    return from_json(lit(f"[{','.join(map(str, values))}]"), "array<bigint>")


def _zip_library() -> bytes:
    package_dir = Path(starmill.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def _release_memory_after(results: Iterator) -> Iterator:
    """Yield `results`, then release unused Arrow memory that a reused Python worker would hold between tasks."""
    yield from results
    pa.default_memory_pool().release_unused()
