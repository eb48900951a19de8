"""Find benchmark items in documents using size-partitioned MinHash containment search, without Python UDFs.

An item fully contained in a long document has a tiny Jaccard similarity to it, so no single signature length suits
all documents. As in Zhu et al., "LSH Ensemble" (2016), documents are partitioned by size, and each partition's upper
bound determines the signature length needed to detect containment at the threshold.

Signatures use one permutation hashing (Li et al., 2012): the hash range is split into bins, and a set's signature is
its minimum hash in each. Only non-empty bins are emitted. A document and an item form a candidate pair if enough bins
have the same minimum in both, and each candidate is verified against the full shingle sets.

Item signatures are broadcast if their measured size allows. Otherwise, a fixed-size Bloom filter is applied first, so
that only potentially matching minima and the texts of likely candidates are shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil, expm1, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    nullif,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from starmill.llm.documents import ROW_KEYS, row_keys, text_or_empty, exclude_documents
from starmill.operators.lookup import Lookup
from starmill.storage.scratch import checkpoint, checkpoint_and_measure

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
HASH_BITS = 64
ROUNDING_TOLERANCE = 1e-9
# A shingle shared by more items than this is treated as template text, which does little to identify an item.
TEMPLATE_ITEM_THRESHOLD = 16
HOT_KEY_SAMPLE_FRACTION = 0.05


@dataclass(frozen=True)
class ContainmentRule:
    """Match criteria: a document must contain at least a `threshold` fraction of an item's distinct shingles.

    Each shingle has `shingle_words` words. Signatures are sized for a false negative rate of at most `miss_chance`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-6

    def agreement(self, spare_bits: int) -> float:
        """Return a lower bound on the probability that a shared shingle is its bin's minimum in both sets, given
        2 ** `spare_bits` bins per shingle of the partition's largest document."""
        load_factor = 2.0**-spare_bits / self.threshold
        return -expm1(-load_factor) / load_factor

    def spare_bits(self, min_item_size: int) -> int:
        """Return the fewest extra bin bits that keep the smallest item's false negative rate within `miss_chance`."""
        overlap = ceil(self.threshold * min_item_size - ROUNDING_TOLERANCE)
        choices = range(-HASH_BITS, HASH_BITS)
        return next(
            (
                bits
                for bits in choices
                if (1 - self.agreement(bits)) ** overlap <= self.miss_chance
            ),
            HASH_BITS,
        )

    def needed_minima(self, item_size: Column, spare_bits: int) -> Column:
        """Return the number of matching minima required of a candidate pair, from Hoeffding's inequality."""
        overlap = F.ceil(item_size * self.threshold - ROUNDING_TOLERANCE)
        margin = sqrt(overlap * -log(self.miss_chance) / 2)
        return greatest(F.ceil(overlap * self.agreement(spare_bits) - margin), lit(1))


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `text`) it contains, with columns `doc_id`,
    `item_id`, `item_copies`, `shared_shingles`, `item_shingles` and `containment`.

    Text is tokenised into lowercase runs of letters and digits, so matching ignores case, punctuation and spacing.
    Shingles are compared by 64-bit hash. A text shorter than the shingle size forms a single shingle, so such an item
    matches only a document with the same words. Null texts and texts without words never match. Duplicate documents
    are reported once, as are items with identical shingle sets, under their smallest id. Null ids are preserved, and
    other columns are ignored.
    """
    return _find_leaked_pairs(docs, items, rule).drop(*ROW_KEYS)


def drop_leaks(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, leaving all other rows unchanged."""
    return exclude_documents(docs, _find_leaked_pairs(docs, items, rule))


def _find_leaked_pairs(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule
) -> DataFrame:
    texts = docs.select("doc_id", *row_keys(), text_or_empty().alias("text"))
    item_groups = items.select(
        "item_id", _shingle_hashes(text_or_empty(), rule).alias("item_set")
    ).groupBy("item_set")
    distinct_items, stats = checkpoint_and_measure(
        item_groups.agg(
            F.min("item_id").alias("item_id"), count("*").alias("item_copies")
        ).withColumns(
            {"item": xxhash64("item_set"), "item_shingles": size("item_set")}
        ),
        smallest=F.min(nullif("item_shingles", lit(0))),
    )
    candidates = _find_candidate_pairs(
        texts, distinct_items, rule, rule.spare_bits(stats["smallest"] or 1)
    )

    lookup = Lookup(Lookup(distinct_items, "item").join(candidates, "inner"), *ROW_KEYS)
    candidate_docs = lookup.join_sparse(texts, "left_semi").withColumn(
        "doc_set", _shingle_hashes(col("text"), rule)
    )
    overlap = size(array_intersect("doc_set", "item_set")).alias("shared_shingles")
    pairs = lookup.join(candidate_docs.drop("text"), "inner", origin=texts)
    verified = checkpoint(
        pairs.select(
            "doc_id", *ROW_KEYS, "item_id", "item_copies", overlap, "item_shingles"
        )
    )
    scored = verified.withColumn(
        "containment", col("shared_shingles") / col("item_shingles")
    )
    return scored.filter(col("containment") >= rule.threshold).distinct()


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, rule: ContainmentRule, spare_bits: int
) -> DataFrame:
    """Return the document-item pairs that match in enough bins at the signature length of the document's partition."""
    index = Lookup(_build_item_index(items, rule, spare_bits), "minimum")
    sample = _minhash_signatures(
        texts.sample(HOT_KEY_SAMPLE_FRACTION, seed=0), rule, spare_bits
    )
    joined = index.join_sparse(
        _minhash_signatures(texts, rule, spare_bits), "inner", origin=sample
    )
    matches = joined.filter(
        _is_bin_minimum(col("minimum"), col("previous"), col("bin_bits"))
    )
    match_counts = matches.groupBy(*ROW_KEYS, "item", "needed").count()
    return checkpoint(
        match_counts.filter(col("count") >= col("needed")).select(*ROW_KEYS, "item")
    )


def _minhash_signatures(
    texts: DataFrame, rule: ContainmentRule, spare_bits: int
) -> DataFrame:
    """Return one row per document and non-empty bin. Size partition p holds documents of up to 2 ** p shingles."""
    hashes = col("hashes")
    partition = F.ceil(log2(greatest(size(hashes), lit(1))))
    bin_bits = least(greatest(partition + spare_bits, lit(1)), lit(HASH_BITS)).cast(
        "int"
    )
    hashed = texts.select(
        *ROW_KEYS, _shingle_hashes(col("text"), rule).alias("hashes")
    ).withColumn("bin_bits", bin_bits)
    minima = F.filter(
        hashes,
        lambda value, i: _is_bin_minimum(value, get(hashes, i - 1), col("bin_bits")),
    )
    return hashed.select(*ROW_KEYS, "bin_bits", explode(minima).alias("minimum"))


def _build_item_index(
    items: DataFrame, rule: ContainmentRule, spare_bits: int
) -> DataFrame:
    """Index item signatures for all size partitions at once: a hash is a minimum if `previous` is in another bin.

    An item's template shingles are assumed to match and left out of the index, provided at least one real match is
    still required. This prevents a join explosion on phrases common to many documents and many items.
    """
    hashes = col("item_set")
    entries = transform(
        hashes,
        lambda value, i: struct(
            value.alias("minimum"), get(hashes, i - 1).alias("previous")
        ),
    )
    min_matches = rule.needed_minima(col("item_shingles"), spare_bits)
    index = items.select("item", min_matches.alias("needed"), inline(entries))
    templates = Lookup(
        index.groupBy("minimum").count().filter(col("count") > TEMPLATE_ITEM_THRESHOLD),
        "minimum",
    )

    item_window = Window.partitionBy("item")
    rank = row_number().over(item_window.orderBy(desc("count"), "minimum"))
    flagged = templates.join(index).withColumn(
        "assumed", col("count").isNotNull() & (rank < col("needed"))
    )
    adjusted = flagged.withColumn(
        "needed", col("needed") - count_if("assumed").over(item_window)
    )
    return adjusted.filter(~col("assumed")).select(
        "minimum", "previous", "item", "needed"
    )


def _is_bin_minimum(value: Column, previous: Column, bin_bits: Column) -> Column:
    """Check whether a hash is the minimum of its bin, given the preceding hash in its sorted set."""
    prefix_diff = call_function(
        "shiftrightunsigned", value.bitwiseXOR(previous), HASH_BITS - bin_bits
    )
    return ~prefix_diff.eqNullSafe(0)


def _shingle_hashes(text: Column, rule: ContainmentRule) -> Column:
    """Return the sorted, distinct hashes of the text's shingles."""

    def hash_shingles(words: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(words) - rule.shingle_words + 1, lit(1))
        )
        hashes = transform(
            starts, lambda start: xxhash64(F.slice(words, start, rule.shingle_words))
        )
        return when(size(words) > 0, hashes).otherwise(array())

    words = regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)
    return sort_array(array_distinct(_evaluate_once(words, hash_shingles)))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind `value` to a variable and apply `func`, so that nested lambdas do not recompute it for every element."""
    return transform(array(value), func)[0]
