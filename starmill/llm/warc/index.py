"""A sorted two-level capture index: compressed blocks of lines and a sparse block directory.

Each line holds a URL key and an entry, separated by a space. Keys start with the reversed host, so a site and its
subdomains fall in one key range. Each sorted range partition is written as a part: a file of gzip blocks and a
directory file with the first key, offset and length of each block. A lookup binary-searches the parts' first keys,
then the part's directory, and range-reads the matching blocks.
"""

import gzip
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    substring_index,
)

from starmill.llm.tasks import Batches, from_tuples, map_batches, to_tuples
from starmill.llm.warc.files import SharedFiles, unique_filename
from starmill.session import shuffle_partitions

# Matches the scheme and user info, then captures the host, port, and path with query.
URL_PATTERN = (
    r"(?s)^(?:[^/?#]*://)?(?:[^/?#]*@)?([^/?#]*?)(:\d*)?(?:/|(?=[?#])|\z)([^#]*)"
)
BLOCKS_SUFFIX = ".cdx.gz"
DIRECTORY_SUFFIX = ".idx"
MAX_KEY_SENTINEL = b"\xff"

PARTS_SCHEMA = pa.schema({"first_key": pa.binary(), "part": pa.string()})
REQUESTS_SCHEMA = pa.schema(
    {"part": pa.string(), "low": pa.binary(), "high": pa.binary()}
)
ENTRIES_SCHEMA = pa.schema({"entry": pa.string()})


def url_key(url: Column) -> Column:
    """Build a SURT-style key such as `com,example,www)/en/1?page=2`: lowercase, without scheme, user info or fragment.

    Whitespace and control characters are replaced with `%20`. A null URL is treated as empty.
    """
    normalized_url = regexp_replace(
        lower(coalesce(url, lit(""))), r"[\x00-\x20\x7f]", "%20"
    )
    host, port, path_and_query = (
        regexp_extract(normalized_url, URL_PATTERN, group) for group in (1, 2, 3)
    )
    return concat(
        array_join(reverse(split(host, r"\.")), ","), port, lit(")/"), path_and_query
    )


def site_prefixes(host: Column) -> Column:
    """Return the key prefixes that match a host's default port, its explicit ports and its subdomains."""
    reversed_host = substring_index(url_key(host), ")", 1)
    return array(*(concat(reversed_host, lit(delimiter)) for delimiter in "):,"))


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored in `folder`, which must include a URI scheme."""

    spark: SparkSession
    folder: str

    def write(self, entries: DataFrame, block_lines: int) -> None:
        """Write (`key`, `entry`) rows, range-partitioned on both columns so a hot key is spread across parts."""
        lines = entries.select(col("key").cast("binary"), col("entry").cast("binary"))
        sorted_lines = lines.repartitionByRange("key", "entry").sortWithinPartitions(
            "key", "entry"
        )
        parts = map_batches(
            sorted_lines,
            partial(_write_part, f"{self.folder}/blocks", block_lines),
            PARTS_SCHEMA,
        )
        parts.write.parquet(f"{self.folder}/parts")

    def find(self, keys: DataFrame, as_prefixes: bool = False) -> DataFrame:
        """Return every `entry` matching each distinct input `key`, exactly or by prefix if `as_prefixes` is set.

        Only the list of parts, which has one row per writer task, is collected and broadcast.
        """
        parts = sorted(
            tuple(row)
            for row in self.spark.read.parquet(f"{self.folder}/parts").collect()
        )
        low = col("key").cast("binary")
        high = concat(low, lit(MAX_KEY_SENTINEL)) if as_prefixes else low
        key_ranges = (
            keys.select("key").distinct().select(low.alias("low"), high.alias("high"))
        )
        requests = map_batches(
            key_ranges,
            partial(_route_requests, self.spark.sparkContext.broadcast(parts)),
            REQUESTS_SCHEMA,
        )
        requests_by_part = requests.repartition(
            shuffle_partitions(self.spark), "part"
        ).sortWithinPartitions("part", "low")
        return map_batches(
            requests_by_part,
            partial(_search_parts, f"{self.folder}/blocks"),
            ENTRIES_SCHEMA,
        )


class IndexPart:
    """A reader for one index part that caches its directory and most recently used blocks in memory."""

    def __init__(self, files: SharedFiles, name: str):
        self._files, self._name = files, name
        directory = [
            line.split(b" ")
            for line in files.read(name + DIRECTORY_SUFFIX).splitlines()
        ]
        self._first_keys = [key for key, _, _ in directory]
        self._places = [(int(offset), int(length)) for _, offset, length in directory]
        self._block = lru_cache(maxsize=2)(self._read_block)

    def entries(self, low: bytes, high: bytes) -> Iterator[bytes]:
        """Yield the entries with keys between `low` and `high`, inclusive."""
        for block_index in _find_overlapping_ranges(self._first_keys, low, high):
            keys, entries = self._block(block_index)
            yield from entries[bisect_left(keys, low) : bisect_right(keys, high)]

    def _read_block(self, block_index: int) -> tuple[tuple[bytes, ...], ...]:
        block = gzip.decompress(
            self._files.read(self._name + BLOCKS_SUFFIX, *self._places[block_index])
        )
        return tuple(
            zip(*(line.split(b" ", 1) for line in block.splitlines()), strict=True)
        )


def _find_overlapping_ranges(first_keys: list[bytes], low: bytes, high: bytes) -> range:
    """Return the indices of the parts or blocks that may contain keys in [`low`, `high`], given their first keys."""
    return range(
        max(bisect_left(first_keys, low) - 1, 0), bisect_right(first_keys, high)
    )


def _write_part(folder: str, block_lines: int, batches: Batches) -> Batches:
    lines = to_tuples(batches)
    part_name = unique_filename()
    directory = []
    if (first_line := next(lines, None)) is None:
        return
    with SharedFiles(folder) as files:
        with files.create(part_name + BLOCKS_SUFFIX) as blocks_file:
            for block in batched(chain([first_line], lines), block_lines):
                member = gzip.compress(
                    b"".join(b"%b %b\n" % line for line in block),
                    compresslevel=6,
                    mtime=0,
                )
                directory.append(
                    b"%b %d %d\n" % (block[0][0], blocks_file.tell(), len(member))
                )
                blocks_file.write(member)
        with files.create(part_name + DIRECTORY_SUFFIX) as directory_file:
            directory_file.write(b"".join(directory))
    yield from from_tuples([(first_line[0], part_name)], PARTS_SCHEMA)


def _route_requests(parts: Broadcast, batches: Batches) -> Batches:
    first_keys = [key for key, _ in parts.value]
    part_names = [name for _, name in parts.value]
    requests = (
        (part_names[index], *bounds)
        for bounds in to_tuples(batches)
        for index in _find_overlapping_ranges(first_keys, *bounds)
    )
    yield from from_tuples(requests, REQUESTS_SCHEMA)


def _search_parts(folder: str, batches: Batches) -> Batches:
    with SharedFiles(folder) as files:
        for part_name, requests in groupby(to_tuples(batches), itemgetter(0)):
            part = IndexPart(files, part_name)
            matches = (
                entry for _, low, high in requests for entry in part.entries(low, high)
            )
            yield from from_tuples(zip(matches), ENTRIES_SCHEMA)
