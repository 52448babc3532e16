"""Detect test items in training documents, using only built-in Spark functions.

An item has leaked into a document that contains most of its word shingles. Jaccard similarity
approaches zero for long documents, so the search uses containment instead. As in LSH Ensemble
(Zhu et al., 2016), sets are partitioned by size, and each partition's MinHash is tuned to its
upper bound:

1. An item's signature is its smallest shingle hashes. The length is chosen so that a document
   meeting the threshold for any item in the partition must contain some of that item's signature.
2. A document's sketch is all its hashes up to the largest signature hash of any item it could
   contain. It grows with the document and includes every such signature hash in the document.
3. Candidate pairs with enough matching hashes are verified against the actual shingles.

The first two steps have no false negatives, so the result is exact. If the signatures are too large
to broadcast, a Bloom filter prunes the corpus hashes so that only likely matches are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from pennytrail.functions.relational import skew_aware_join
from pennytrail.functions.screens import build_bloom_filter, screened
from pennytrail.llm.frames import (
    broadcast_if_small,
    checkpoint,
    distil,
    document_key,
    is_broadcastable,
    unique_column_name,
    text_or_empty,
)

# Scripts written without spaces: Thai and Lao, Burmese, Khmer, kana and Han.
UNSPACED_SCRIPT_RANGES = (
    r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{323AF}"
)
WORD_CHARS = r"\p{L}\p{N}\p{M}"
WORD_PATTERN = rf"[a-z[{WORD_CHARS}&&[^{UNSPACED_SCRIPT_RANGES}]]]+|[{UNSPACED_SCRIPT_RANGES}&&[{WORD_CHARS}]]"

# Extra hashes per signature, so that a single chance match does not produce a candidate.
SPARE_HASHES = 1

# Shingles shared by more items than this are common phrases, and are picked last for signatures.
COMMON_PHRASE_ITEMS = 8


@dataclass(frozen=True)
class ContainmentSearch:
    """Finds leaks: documents containing at least a `threshold` fraction of an item's shingles.

    Shingles have `shingle_words` words. Words are lowercased runs of letters and digits, so
    matching ignores case, spacing and punctuation. In scripts without spaces, every character is a
    word. An item shorter than a shingle forms one shingle of its own length, so even a single word
    is found. Null, empty and other texts without words match nothing. Items are rows of `item_id`
    and `text`.
    """

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be in (0, 1], and a shingle needs a word"
            )

    def leaks(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return each leak's `doc_id`, `item_id`, item `n_shingles`, `n_shared` and `containment`.

        Both inputs are deduplicated by id and text. Null ids are preserved. The result is empty if
        either input is empty.
        """
        matches = distil(docs.sparkSession, "leaks", lambda: self._search(docs, items))
        containment = (col("n_shared") / col("n_shingles")).alias("containment")
        return matches.select(
            "document.doc_id", "item_id", "n_shingles", "n_shared", containment
        )

    def decontaminate(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Drop documents that contain a leaked item, leaving the other rows unchanged."""
        join_key = unique_column_name(docs, "leaked")

        def find_contaminated_keys() -> DataFrame:
            return (
                self._search(docs, items)
                .select(col("document").alias(join_key))
                .distinct()
            )

        contaminated_keys = broadcast_if_small(
            distil(docs.sparkSession, "leaked", find_contaminated_keys)
        )
        return docs.join(contaminated_keys, document_key() == col(join_key), "anti")

    def _search(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        items = items.select("item_id", _words().alias("words")).distinct()
        item_sets = checkpoint(self._item_sets(items), "items")
        signatures = checkpoint(self._signatures(item_sets), "signatures")
        docs = docs.select(
            document_key().alias("document"), text_or_empty().alias("text")
        )
        # Safe to collect: one row per size partition and shingle width, a few dozen at most.
        partitions = signatures.groupBy("width", "upper").agg(
            F.min("fits_into"), F.max("hash")
        )
        partitions = partitions.drop("upper").collect()
        widths = sorted({width for width, _, _ in partitions}) or [self.shingle_words]
        candidates = self._candidates(docs, signatures, partitions, widths)
        candidates = checkpoint(candidates, "candidates")
        doc_shingles = concat(
            *(_shingles(col("words"), width) for width in widths)
        ).alias("held")
        candidate_docs = docs.join(
            broadcast_if_small(candidates.select("document")), "document", "semi"
        )
        candidate_docs = candidate_docs.distinct().select(
            "document", _words().alias("words")
        )
        shared_count = F.size(array_intersect("held", "shingles")).alias("n_shared")
        return (
            candidate_docs.select("document", doc_shingles)
            .join(candidates, "document")
            .join(item_sets, "item")
            .select("document", "words", "n_shingles", shared_count)
            .where(col("n_shared") / col("n_shingles") >= self.threshold)
            .join(items, "words")
            .drop("words")
        )

    def _item_sets(self, items: DataFrame) -> DataFrame:
        """Return distinct item texts with their `shingles` and size partition's `upper` bound."""
        size = F.size("shingles")
        return (
            items.select("words")
            .where(F.size("words") > 0)
            .distinct()
            .withColumn(
                "shingles", array_distinct(_shingles(col("words"), self.shingle_words))
            )
            .withColumns({"n_shingles": size, "upper": _partition_upper_bound(size)})
            .withColumn("item", monotonically_increasing_id())
        )

    def _signatures(self, item_sets: DataFrame) -> DataFrame:
        """Return a row per `item` and signature `hash`, with a leak's minimum hits as `needs`."""
        hashes = explode(
            array_distinct(_shingle_hashes(col("words"), self.shingle_words))
        )
        width = least(F.size("words"), lit(self.shingle_words)).alias("width")
        item_hashes = item_sets.select(
            "item", "n_shingles", "upper", width, hashes.alias("hash")
        )
        is_common = (count("*") > COMMON_PHRASE_ITEMS).alias("is_stock")
        item_hashes = skew_aware_join(
            item_hashes, item_hashes.groupBy("hash").agg(is_common), ["hash"], "inner"
        )
        ranked_hashes = sort_array(collect_list(struct("is_stock", "hash")))["hash"]
        signature_length = self._dispensable(col("upper")) + 1 + SPARE_HASHES
        min_hits = F.size("signature") - self._dispensable(col("n_shingles"))
        min_shingles = col("n_shingles") - self._dispensable(col("n_shingles"))
        return (
            item_hashes.groupBy("item", "n_shingles", "upper", "width")
            .agg(F.slice(ranked_hashes, 1, signature_length).alias("signature"))
            .withColumns({"needs": min_hits, "fits_into": min_shingles})
            .withColumn("hash", explode("signature"))
            .drop("signature")
        )

    def _candidates(
        self,
        docs: DataFrame,
        signatures: DataFrame,
        partitions: list[Row],
        widths: list[int],
    ) -> DataFrame:
        """Return `document` and `item` pairs whose sketch and signature share enough hashes."""
        size = F.size("words")
        null_hash = lit(None).cast("bigint")
        hash_limits = (
            when(size - width + 1 >= min_shingles, max_hash)
            for width, min_shingles, max_hash in partitions
        )
        hashes = reduce(
            concat, (_shingle_hashes(col("words"), width) for width in widths)
        )
        sketches = (
            docs.select("document", _words().alias("words"))
            .withColumn("ceiling", greatest(null_hash, null_hash, *hash_limits))
            .withColumn(
                "hash", explode(F.filter(hashes, lambda h: h <= col("ceiling")))
            )
            .select("document", "hash")
        )
        item_hashes = signatures.select("hash", "item", "needs")
        if is_broadcastable(item_hashes):
            item_hashes = broadcast(item_hashes)
        else:
            # Signatures hold the smallest hashes, so rehash them to distribute the bits uniformly.
            sketches = screened(
                sketches,
                xxhash64("hash"),
                build_bloom_filter(item_hashes, xxhash64("hash")),
            )
        return (
            sketches.join(item_hashes, "hash")
            .groupBy("document", "item", "needs")
            .agg(F.size(collect_set("hash")).alias("hits"))
            .where(col("hits") >= col("needs"))
            .select("document", "item")
        )

    def _dispensable(self, size: Column) -> Column:
        """Return how many of `size` shingles a leak may be missing, erring on the high side."""
        return floor(size * (1 - self.threshold) + 1e-9).cast("int")


def _shingle_starts(words: Column, width: int) -> Column:
    """Return shingle start indices. Short inputs give one shingle, as null words are skipped."""
    return sequence(lit(0), greatest(F.size(words) - width, lit(0)))


def _shingles(words: Column, width: int) -> Column:
    return transform(
        _shingle_starts(words, width),
        lambda i: concat_ws(" ", *_word_window(words, i, width)),
    )


def _shingle_hashes(words: Column, width: int) -> Column:
    return transform(
        _shingle_starts(words, width),
        lambda i: xxhash64(*_word_window(words, i, width)),
    )


def _word_window(words: Column, start: Column, width: int) -> list[Column]:
    return [get(words, start + offset) for offset in range(width)]


def _words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(WORD_PATTERN), 0)


def _partition_upper_bound(size: Column) -> Column:
    """Round a set size up to a power of two, the upper bound of its size partition."""
    return F.pow(2, ceil(log2(size))).cast("bigint")
