"""Queries that run each operator on a corpus folder with its production settings.

The folder contains `documents`, `labels`, `benchmark`, `pages` and `embeddings`, each as `<table>.parquet`.
"""

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
)

from starmill.llm.decontamination import find_leaks
from starmill.llm.documents import text_or_empty
from starmill.llm.language import LanguageModel, fit_languages, identify_language
from starmill.llm.neighbours import nearest_neighbours
from starmill.llm.packing import pack_documents
from starmill.llm.quality import QualityModel, fit_quality, score_quality
from starmill.llm.sharding import ShardedTable, assign_shards
from starmill.llm.simhash import near_duplicate_groups
from starmill.llm.toxicity import fit_toxicity, score_toxicity
from starmill.llm.training import in_fold
from starmill.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, fit_from_rules
from starmill.llm.warc.archive import WebArchive
from starmill.sources.tables import table_file_name
from starmill.storage.scratch import new_scratch_path

# (held-out fold, number of folds) for each model.
QUALITY_FOLD = (0, 5)
TOXICITY_FOLD = (1, 3)
LANGUAGE_FOLD = (1, 3)
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
LANGUAGE_THRESHOLD = 0.5

NEIGHBOURS, QUERY_SPACING = 20, 20
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
CAPTURE_TIME = datetime(2025, 1, 1, tzinfo=UTC)
TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
BYTES_PER_ROW = 16


def read_corpus_table(spark: SparkSession, corpus: str, table: str) -> DataFrame:
    """Read one table from a corpus folder without enforcing a schema."""
    return spark.read.parquet(f"{corpus}/{table_file_name(table)}")


def quality_model(docs: DataFrame, corpus: str) -> QualityModel:
    """Fit the quality model on the labelled documents outside the held-out fold."""
    return fit_quality(
        docs,
        _training_labels(docs.sparkSession, corpus, "quality", in_fold(*QUALITY_FOLD)),
    )


def language_model(docs: DataFrame) -> LanguageModel:
    """Fit the language identification model on the documents outside the held-out fold."""
    return fit_languages(docs.filter(~in_fold(*LANGUAGE_FOLD)))


def training_pieces(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece with its token `ids` and their CRC-32.

    The tokenizer defaults to the word-level BPE in the folder set by the TOKENIZER_DIR environment variable.
    """
    tokenizer_file = tokenizer_file or str(
        Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_NAME
    )
    pieces = pack_documents(docs, tokenizer_file, END_OF_DOCUMENT)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def nearest_embeddings(spark: SparkSession, corpus: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_corpus_table(spark, corpus, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_SPACING == 0), NEIGHBOURS
    )


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's probability of being toxic, with a third of the labels held out from training."""
    docs = read_corpus_table(spark, corpus, "documents")
    is_held_out = in_fold(*TOXICITY_FOLD)
    model = fit_toxicity(docs, _training_labels(spark, corpus, "toxic", is_held_out))
    return _apply_threshold(
        score_toxicity(docs, model, "score"), is_held_out, TOXICITY_THRESHOLD
    )


def simhash_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id among its near duplicates."""
    groups_df = near_duplicate_groups(read_corpus_table(spark, corpus, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Classify each page as allowed or blocked by its matching URL rule, falling back to the trained model."""
    pages = read_corpus_table(spark, corpus, "pages")
    classified_df = classify_urls(pages, URL_RULES, fit_from_rules(pages, URL_RULES))
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_chance"
    )


def archived_pages(
    spark: SparkSession, corpus: str, folder: str | None = None
) -> DataFrame:
    """Archive all pages in `folder`, read them back by URL, and return metadata for the fetched records."""
    pages = read_corpus_table(spark, corpus, "pages")
    archive = WebArchive(spark, folder or new_scratch_path(spark, "archive"))
    archive.write(pages, CAPTURE_TIME)
    size = length("payload").cast("long")
    digest = sha2("payload", 256)
    return archive.fetch(pages).select(
        "page_id",
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's quality, with a fifth of the labels held out from training."""
    docs = read_corpus_table(spark, corpus, "documents")
    scored_df = score_quality(docs, quality_model(docs, corpus), "score")
    return _apply_threshold(scored_df, in_fold(*QUALITY_FOLD), QUALITY_THRESHOLD)


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language, with a third of the documents held out from training."""
    docs = read_corpus_table(spark, corpus, "documents")
    return identify_language(docs, language_model(docs)).select(
        "doc_id",
        in_fold(*LANGUAGE_FOLD).alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
    )


def benchmark_leaks(spark: SparkSession, corpus: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains the item."""
    return find_leaks(
        read_corpus_table(spark, corpus, "documents"),
        read_corpus_table(spark, corpus, "benchmark"),
    )


def packed_pieces(
    spark: SparkSession, corpus: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return training_pieces(
        read_corpus_table(spark, corpus, "documents"), tokenizer_file
    ).drop("ids")


def document_shards(
    spark: SparkSession, corpus: str, folder: str | None = None
) -> DataFrame:
    """Write all documents to `folder` as 40 shards with equal row counts, and read back the shard assignments.

    Rows are Hilbert-clustered by language, source and length. Identical texts are adjacent within a cell.
    """
    docs = read_corpus_table(spark, corpus, "documents")
    checksum = crc32(text_or_empty())
    size = octet_length(text_or_empty()).cast("long") + BYTES_PER_ROW
    table = ShardedTable(spark, folder or new_scratch_path(spark, "shards"))
    table.write(
        assign_shards(docs, SHARD_DIMENSIONS, SHARDS, [checksum, col("doc_id")], size),
        SHARD_DIMENSIONS,
    )
    return table.read().select(
        "doc_id",
        size.alias("size"),
        checksum.alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def _training_labels(
    spark: SparkSession, corpus: str, label_col: str, is_held_out: Column
) -> DataFrame:
    return (
        read_corpus_table(spark, corpus, "labels")
        .filter(~is_held_out)
        .select("doc_id", col(label_col).alias("label"))
    )


def _apply_threshold(
    scored_df: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
