"""Small test corpora. All text, URLs and toxic content are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": LONG, "text": TEXT, "lang": TEXT, "source": TEXT, "n_chars": LONG}
    ),
    "labels": pa.schema({"doc_id": LONG, "quality": INT, "toxic": INT}),
    "benchmark": pa.schema({"item_id": LONG, "text": TEXT}),
    "pages": pa.schema({"page_id": LONG, "url": TEXT, "html": TEXT}),
    "embeddings": pa.schema({"vec_id": LONG, "embedding": pa.list_(pa.float32())}),
}
# Added to every table to test name collisions with the operators' output and intermediate columns.
CLASHING_COLUMN_NAMES = """
    row count score label held_out language fingerprint leader id_key text_key item host rule verdict digest original
    key curve run before shard slot size ids lists rank ties
""".split()


def random_text(seed, num_words, alphabet="abcdefgh"):
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def table(table_name, rows):
    """Build an Arrow table from the rows, padding missing fields with nulls and adding the clashing columns."""
    schema = SCHEMAS[table_name]
    result = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    for column in CLASHING_COLUMN_NAMES:
        result = result.append_column(column, pa.array([column] * len(rows), TEXT))
    return result


def create_corpus_df(spark, table_name, rows):
    """Create a DataFrame from the Arrow table built by `table`."""
    return spark.createDataFrame(table(table_name, rows))


def write_corpus(folder, **rows):
    """Write each table as two Parquet files, empty unless rows are given, and return the folder path."""
    for table_name in SCHEMAS:
        table_dir = Path(folder) / f"{table_name}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(2):
            pq.write_table(
                table(table_name, rows.get(table_name, [])[part::2]),
                table_dir / f"{part}.parquet",
            )
    return str(folder)


def read_records(folder, table_name):
    """Read a corpus table as a list of dictionaries."""
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


LONG_TEXT = "\n".join(random_text(seed, 300) + "." for seed in range(400))
LEAKED_ITEM = random_text("item", 30)
EDGE_CASE_DOCUMENTS = [
    *(
        (doc_id, random_text(-doc_id, 60) + ".", "aa", f"site{doc_id % 3}", 300)
        for doc_id in range(1, 13)
    ),
    *(
        (doc_id, random_text(-doc_id, 60, "stuvwxyz") + ".", "zz", "site0", 300)
        for doc_id in range(13, 25)
    ),
    *(
        (doc_id, "$$$ BUY!! ### " * doc_id, "aa", "spam", 14 * doc_id)
        for doc_id in range(25, 31)
    ),
    (31, None, "aa", None, None),
    (32, "", None, "site1", 0),
    (33, " \t\r\n\x0b ", "aa", "site1", 6),
    (34, "12345 67.89", "zz", "site1", 11),
    (35, LONG_TEXT, "aa", "site2", len(LONG_TEXT)),
    (
        36,
        "İ. क़. ΟΔΟΣ, naïve café 😀 漢字 \x00 á, <|endoftext|> It's.",
        None,
        "site2",
        60,
    ),
    *[(37, random_text("repeated", 80) + ".", "aa", "site0", 400)] * 3,
    (38, random_text("one id", 50) + ".", "aa", "site0", 250),
    (38, f"{random_text('two texts', 50)} {LEAKED_ITEM}.", "aa", "site0", 400),
    (39, random_text(-1, 60) + ".", "aa", "site2", 300),
    (None, random_text("no id", 50) + ".", "aa", "site0", 250),
    (None, None, None, None, None),
    (-(2**63), random_text("lowest id", 40) + ".", "aa", "site0", 200),
]
EDGE_CASE_LABELS = [
    *((doc_id, int(doc_id < 25), int(doc_id % 4 == 0)) for doc_id in range(1, 31)),
    (2, 1, 0),
    (31, 0, 0),
    (32, None, None),
    (37, 1, 0),
    (None, 1, 1),
    (999, 1, 1),
]
EDGE_CASE_PAGES = [
    (1, "https://www.example.com/en/1", "<p>" + "same é " * 30),
    (5, "https://Blog.Example.COM/en/2?x=/y#z", "<p>" + "same é " * 30),
    (3, "http://example.net/es/3", "<p>" + "same é " * 30),
    (None, "http://example.net/fr/", "<p>" + "same é " * 30),
    (6, "http://example.net/es/3", "é" * 50),
    (7, "http://example.com", "é" * 50),
    (8, "no scheme/en/", "x" * 99),
    (9, "", "x" * 99),
    (10, None, None),
    (11, "ftp://user@host.example.org:21/a b\r\nWARC-Type: revisit", ""),
    (
        12,
        "https://notexample.com/en/" + "long/" * 20_000,
        "\r\n\r\nWARC/1.1\r\n\r\n" + LONG_TEXT,
    ),
    *[(13, "https://ÉXAMPLE.com?u=http://example.net/es/", "twice " * 40)] * 2,
]
EDGE_CASE_EMBEDDINGS = [
    *((vec_id, [float(vec_id % 3), 1.0, -0.5 * vec_id]) for vec_id in range(12)),
    *((vec_id, [1.0, 1.0, 1.0]) for vec_id in (20, 21, 22, 22)),
    (-40, [2.0]),
    (40, None),
    (60, [0.0, 0.0, 0.0]),
    (80, [1.0, None, 1.0]),
    (100, [1.0, float("nan"), 1.0]),
    (120, [float("-inf"), 1.0, 1.0]),
    (140, []),
    (None, [9.0, 9.0, 9.0]),
]
EDGE_CASE_CORPUS = {
    "documents": EDGE_CASE_DOCUMENTS,
    "labels": EDGE_CASE_LABELS,
    "benchmark": [
        (4, LEAKED_ITEM),
        (2, LEAKED_ITEM.upper()),
        (3, None),
        (5, ""),
        (6, "ab"),
        (None, random_text("new", 20)),
    ],
    "pages": EDGE_CASE_PAGES,
    "embeddings": EDGE_CASE_EMBEDDINGS,
}
