"""Write pages to WARC files and read them back by URL through the capture index.

Each task attempt writes uniquely named files, and only files listed in the committed captures table belong to the
archive. An executor failure may therefore leave an orphaned file, but never a missing or duplicate record.
"""

import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    floor,
    from_json,
    lit,
    sha2,
    split,
    struct,
    to_json,
    when,
)

from starmill.llm.documents import text_or_empty
from starmill.llm.tasks import Batches, from_tuples, map_batches, to_tuples
from starmill.llm.warc.files import SharedFiles, unique_filename
from starmill.llm.warc.index import CaptureIndex, site_prefixes, url_key
from starmill.llm.warc.records import Capture, Record
from starmill.operators.lookup import Lookup
from starmill.session import shuffle_partitions
from starmill.storage.files import Folder

LOCATION_SCHEMA = "struct<filename: string, offset: bigint, length: bigint>"
FILE_SPLIT_BYTES = 1 << 22

CAPTURES_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "digest": pa.string(),
        "revisits": pa.bool_(),
        "revisited": pa.bool_(),
        "filename": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


class WebArchive:
    """An archive on storage shared by all executors: WARC files in `records`, a `captures` table and its `index`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder).path
        self.index = CaptureIndex(spark, f"{self.folder}/index")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime,
        min_revisit_bytes: int = 100,
        file_bytes: int = 1 << 30,
        block_lines: int = 1000,
    ) -> None:
        """Write and index one record per (`page_id`, `url`, `html`) row. The folder must not contain an archive yet.

        The payload is the full HTML in UTF-8, with null treated as empty. Identical payloads of at least
        `min_revisit_bytes` are deduplicated: the page with the lowest ID becomes a response record and the rest become
        revisit records. Null IDs sort last, and rows tied for the lowest ID are all responses. A null or empty URL is
        read back as null. Other columns are ignored. Files roll over once they reach `file_bytes`, and each index block
        holds up to `block_lines` captures.
        """
        captured_at_utc = captured_at.astimezone(UTC)
        write_partition = partial(
            _write_records,
            f"{self.folder}/records",
            f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}",
            file_bytes,
        )
        map_batches(
            _deduplicate_payloads(pages, min_revisit_bytes),
            write_partition,
            CAPTURES_SCHEMA,
        ).write.parquet(f"{self.folder}/captures")

        captures = self.captures().withColumn(
            "record", struct("filename", "offset", "length")
        )
        original_location = F.min(struct("url", "record"))["record"].alias("original")
        originals = Lookup(
            captures.filter("revisited").groupBy("digest").agg(original_location),
            "digest",
        )
        revisits = originals.join(captures.filter("revisits"))
        resolved = captures.filter(~col("revisits")).unionByName(
            revisits, allowMissingColumns=True
        )
        entry = concat(
            lit(f"{captured_at_utc:%Y%m%d%H%M%S} "),
            to_json(struct("record", "original", "digest")),
        )
        self.index.write(
            resolved.select(url_key(col("url")).alias("key"), entry.alias("entry")),
            block_lines,
        )

    def captures(self) -> DataFrame:
        """Return the `url`, payload `digest`, `filename`, `offset` and `length` of every record."""
        return self.spark.read.parquet(f"{self.folder}/captures")

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Return each record whose URL key matches that of an input `url`, exactly once.

        The columns are `page_id`, `url`, `record_type`, `payload` and `refers_to` (a revisit's original page ID).
        Revisits resolve to the payload of the original response. A payload digest mismatch raises an error.
        """
        return self._read(
            self.index.find(urls.select(url_key(text_or_empty("url")).alias("key")))
        )

    def fetch_sites(self, hosts: DataFrame) -> DataFrame:
        """Like `fetch`, but return all records for each input `host` and its subdomains."""
        prefixes = hosts.select(
            explode(site_prefixes(text_or_empty("host"))).alias("key")
        )
        return self._read(self.index.find(prefixes, as_prefixes=True).distinct())

    def _read(self, entries: DataFrame) -> DataFrame:
        """Read the records for the index entries, partitioned by file split and sorted by filename and offset."""
        parsed_entry = from_json(
            split("entry", " ", 2)[1],
            f"record {LOCATION_SCHEMA}, original {LOCATION_SCHEMA}",
        )
        locations = entries.select(parsed_entry.alias("entry")).select(
            "entry.record.*", "entry.original"
        )
        split_keys = ["filename", floor(col("offset") / FILE_SPLIT_BYTES)]
        partitioned = locations.repartition(
            shuffle_partitions(self.spark), *split_keys
        ).sortWithinPartitions("filename", "offset")
        return map_batches(
            partitioned,
            partial(_read_records, f"{self.folder}/records"),
            RECORDS_SCHEMA,
        )


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's digest and size, and replace duplicate payloads with a reference to the original page."""
    payloads = pages.select(
        col("page_id").cast("long"),
        text_or_empty("url").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumns({"digest": sha2("payload", 256), "size": F.length("payload")})
    original_page = F.min(
        when(col("page_id").isNotNull(), struct("page_id", "url"))
    ).alias("original")
    digest_groups = (
        payloads.filter(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(original_page, count("*").alias("rows"))
    )
    originals = Lookup(digest_groups.filter(col("rows") > 1).drop("rows"), "digest")

    has_original = col("original").isNotNull()
    is_revisit = has_original & ~col("page_id").eqNullSafe(col("original.page_id"))
    payload = when(~is_revisit, col("payload")).alias("payload")
    return originals.join(payloads).select(
        "page_id", "url", "digest", "size", payload, "original"
    )


def _write_records(
    folder: str, date: str, file_bytes: int, batches: Batches
) -> Batches:
    pages = to_tuples(batches)
    with SharedFiles(folder) as files:
        for first_page in pages:
            yield from from_tuples(
                _write_warc_file(files, date, file_bytes, chain([first_page], pages)),
                CAPTURES_SCHEMA,
            )


def _write_warc_file(
    files: SharedFiles, date: str, file_bytes: int, pages: Iterator[tuple]
) -> Iterator[tuple]:
    """Write pages to a new WARC file until it reaches `file_bytes`, yielding a capture row for each."""
    filename = f"{unique_filename()}.warc.gz"
    with files.create(filename) as file:
        file.write(Record.file_info(filename, date).compress())
        for page_id, url, digest, size, payload, original in pages:
            is_revisit = payload is None
            content = (
                Capture(original["page_id"], original["url"], digest)
                if is_revisit
                else payload
            )
            member, offset = (
                Record.of_page(
                    Capture(page_id, url, digest), date, size, content
                ).compress(),
                file.tell(),
            )
            file.write(member)
            yield url, digest, is_revisit, original is not None and not is_revisit, filename, offset, len(
                member
            )
            if file.tell() >= file_bytes:
                return


def _read_records(folder: str, batches: Batches) -> Batches:
    with SharedFiles(folder) as files:
        yield from from_tuples(
            (_read_record(files, *location) for location in to_tuples(batches)),
            RECORDS_SCHEMA,
        )


def _read_record(
    files: SharedFiles,
    filename: str,
    offset: int,
    length: int,
    original_location: dict | None,
) -> tuple:
    record = Record.decompress(files.read(filename, offset, length))
    response = (
        Record.decompress(files.read(*original_location.values()))
        if original_location
        else record
    )
    capture = record.capture
    payload = response.payload
    if hashlib.sha256(payload).hexdigest() != capture.digest:
        raise ValueError(
            f"The payload of the record at byte {offset} of {filename} does not match its digest"
        )
    refers_to = response.capture.page_id if original_location else None
    return capture.page_id, capture.url, record.fields["WARC-Type"], refers_to, payload
