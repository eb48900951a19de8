"""Training corpus pipeline: quality and language filtering, near-deduplication, decontamination and sequence packing.

Each stage takes the session, the previous stage's output, and the corpus directory. Stage output is checkpointed
to Parquet and read back, so an executor failure recomputes at most one stage, and an interrupted run can
resume after its last completed stage.
"""

from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession

from starmill.llm import queries
from starmill.llm.decontamination import drop_leaks
from starmill.llm.language import filter_by_language
from starmill.llm.quality import filter_by_quality
from starmill.llm.simhash import drop_near_duplicates
from starmill.storage.files import Folder, escape_glob
from starmill.storage.scratch import new_scratch_path

# Marker file that Spark creates in the output directory after a successful write.
SUCCESS_MARKER = "_SUCCESS"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have null or blank text or are rejected by the quality model.

    If there are no labels, only documents with null or blank text are dropped.
    """
    return filter_by_quality(
        docs, queries.quality_model(docs, sf_dir), queries.QUALITY_THRESHOLD
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or have no corpus language with a probability above 0.5.

    A document's `lang` may be null. If it is null for all documents, no language is known and the result is empty.
    """
    return filter_by_language(
        docs, queries.language_model(docs), queries.LANGUAGE_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Uncontaminated texts with the same id or a null id are kept."""
    return drop_leaks(docs, queries.read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks packed into training sequences, each chunk with its token ids."""
    return queries.training_pieces(docs)


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, folder: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the documents in the corpus directory `sf_dir` and return the packed chunks.

    Each stage writes to a subdirectory of `folder` named after the stage. `folder` defaults to a new directory under
    `spark.checkpoint.dir`. All stages except the last preserve the document columns, including any extra ones.
    Empty input produces empty output.

    Raises `FileExistsError` if `folder` contains output from an earlier run, unless `resume` is set. Resuming assumes
    the same run on the same corpus, and reads completed stages instead of recomputing them.
    """
    output_dir = Folder(spark, folder or new_scratch_path(spark, "corpus"))
    if not resume and any(output_dir.holds(name) for name, _ in STAGES):
        raise FileExistsError(
            f"{output_dir.path} holds stages of an earlier run; resume it or name a new folder"
        )
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        attempt_path = _resolve_attempt_path(output_dir, name)
        if not output_dir.holds(attempt_path):
            stage(spark, docs, sf_dir).write.parquet(
                f"{output_dir.path}/{attempt_path}"
            )
        docs = spark.read.parquet(escape_glob(f"{output_dir.path}/{attempt_path}"))
    return docs


def _resolve_attempt_path(output_dir: Folder, stage: str) -> str:
    """Return the first completed or unused path among `stage`, `stage-2`, etc., skipping partial output."""
    candidates = chain([stage], (f"{stage}-{attempt}" for attempt in count(2)))
    return next(
        name
        for name in candidates
        if output_dir.holds(f"{name}/{SUCCESS_MARKER}") or not output_dir.holds(name)
    )
