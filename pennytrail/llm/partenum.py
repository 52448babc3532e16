"""Similarity join for words at edit distance 1, using PartEnum (Arasu, Ganti and Kaushik, 2006).

Each word is encoded as a binary vector with one dimension per occurrence of each letter (first,
second, and so on). One edit flips at most two dimensions. The dimensions are *partitioned* into
groups, and each group into parts. At least one group has no more than its share of the flips, so
two matching words agree on that group once that many parts are dropped. A word's signatures
*enumerate* all such choices. Words are joined on signature and verified, with no false negatives.

Anagrams have identical signatures, so some buckets are skewed. Oversized buckets are split
repeatedly by the possible position of the edit until every bucket is small.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    least,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    sort_array,
    split,
    when,
    xxhash64,
)

from pennytrail.llm.frames import broadcast_if_small, checkpoint

# A substitution clears one dimension and sets another.
HAMMING_DISTANCE = 2

# Number of segments to split the range of edit positions into when a bucket is oversized.
NUM_SEGMENTS = 3


@dataclass(frozen=True)
class PartEnum:
    """A signature scheme with `groups` groups of `parts` parts each.

    Buckets with more than `bucket_words` words are oversized. These settings trade signature count
    against candidate count and do not affect the result.
    """

    groups: int = 1
    parts: int = 4
    bucket_words: int = 32

    def __post_init__(self) -> None:
        if self.groups < 1 or self.parts <= HAMMING_DISTANCE // self.groups:
            raise ValueError("Every signature must keep at least one part")

    def signed(self, words_df: DataFrame) -> DataFrame:
        """Return each `word` with its `signatures`."""
        total_parts = self.groups * self.parts
        parts_per_signature = self.parts - HAMMING_DISTANCE // self.groups

        def hash_projection(part: int) -> Column:
            return xxhash64(
                F.filter(
                    "letters", lambda letter: F.ascii(letter) % total_parts == part
                )
            )

        signatures = (
            xxhash64(lit(list(subset)), *(col("projections")[part] for part in subset))
            for group_start in range(0, total_parts, self.parts)
            for subset in combinations(
                range(group_start, group_start + self.parts), parts_per_signature
            )
        )
        return (
            words_df.select("word", sort_array(split("word", "")).alias("letters"))
            .select(
                "word",
                array(*map(hash_projection, range(total_parts))).alias("projections"),
            )
            .select("word", array(*signatures).alias("signatures"))
        )

    def buckets(self, words_df: DataFrame) -> DataFrame:
        """Assign each distinct `word` to every `bucket` that could contain a match.

        Each bucket covers pairs whose shorter word has a given length. A word is assigned to the
        buckets for its own length, where `is_shorter` is true, and for its length minus one.
        """
        word_length = char_length("word")
        entries_df = (
            checkpoint(self.signed(words_df), "signatures")
            .select("word", explode("signatures").alias("bucket"))
            .withColumn("length", explode(array(word_length, word_length - 1)))
            .withColumns({"is_shorter": col("length") == word_length, "start": lit(0)})
            .withColumns({"end": col("length"), "bucket": xxhash64("bucket", "length")})
        )
        # Words that differ at one fixed position all match, and the alphabet bounds their number.
        is_splittable = col("is_shorter") & (col("end") - col("start") > 1)
        pending_df = entries_df.where(is_splittable)
        while True:
            bucket_sizes_df = pending_df.groupBy("bucket").agg(
                count("*").alias("crowd")
            )
            oversized_df = checkpoint(
                bucket_sizes_df.where(col("crowd") > self.bucket_words), "crowded"
            )
            if oversized_df.isEmpty():
                return entries_df.select("word", "bucket", "is_shorter")
            oversized_df = broadcast_if_small(oversized_df)
            entries_df = _split_oversized_buckets(
                entries_df.join(oversized_df, "bucket", "left")
            )
            pending_df = _split_oversized_buckets(
                pending_df.join(oversized_df, "bucket")
            ).where(is_splittable)

    def near_pairs(self, words_df: DataFrame) -> DataFrame:
        """Return pairs where inserting or substituting one code point turns `word` into `other`.

        Input words must be distinct and non-null. For pairs of equal length, `word` sorts first.
        """
        entries_df = self.buckets(words_df)
        others_df = entries_df.select(
            "bucket", col("word").alias("other"), "is_shorter"
        )
        is_ordered = ~col("is_shorter") | (col("word") < col("other"))
        return (
            entries_df.where("is_shorter")
            .select("bucket", "word")
            .join(others_df, "bucket")
            .where(is_ordered & (levenshtein("word", "other", 1) == 1))
            .select("word", "other")
            .distinct()
        )


def _split_oversized_buckets(entries_df: DataFrame) -> DataFrame:
    """Explode entries with a non-null `crowd` into one sub-bucket per segment of their edit range.

    Two words whose edit lies between `start` and `end` share the prefix and suffix outside it.
    """
    start = col("start")
    end = col("end")
    is_oversized = isnotnull("crowd")
    segment_count = when(is_oversized, least(end - start, lit(NUM_SEGMENTS))).otherwise(
        1
    )

    def get_boundary(part: Column) -> Column:
        return start + ((end - start) * part / segment_count).cast("int")

    prefix_and_suffix = left("word", start), right("word", col("length") - end)
    sub_bucket = when(is_oversized, xxhash64("bucket", "part", *prefix_and_suffix))
    return (
        entries_df.withColumn("part", explode(sequence(lit(0), segment_count - 1)))
        .withColumns(
            {"start": get_boundary(col("part")), "end": get_boundary(col("part") + 1)}
        )
        .withColumn("bucket", coalesce(sub_bucket, "bucket"))
        .drop("part", "crowd")
    )
