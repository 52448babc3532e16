"""Collocation mining: find phrases whose parts usually co-occur, scored by the Dice coefficient."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from pennytrail.functions.relational import skew_aware_join
from pennytrail.llm import prefix_free
from pennytrail.llm.frames import checkpoint, distil, task_count

UNKNOWN_LANGUAGE = "und"

# Scores are in millionths.
PERFECT_SCORE = 1_000_000

# Approximate number of tasks whose top phrases are merged by a single task.
_MERGE_BATCH_SIZE = 64


@dataclass(frozen=True)
class PhraseMiner:
    """Finds each language's `top` phrases of 2 to `longest` words seen at least `min_count` times.

    A phrase is dropped if a longer candidate covers at least `absorbed_percent` of its occurrences.
    Phrases are counted in `prefix_free` chunks, which start about every `chunk_words` words; that
    setting does not affect the result.
    """

    min_count: int = 30
    longest: int = 4
    absorbed_percent: int = 80
    top: int = 2000
    chunk_words: int = 16

    def __post_init__(self) -> None:
        if self.longest < 2 or self.chunk_words < 1:
            raise ValueError("A phrase needs two words, and a chunk one")

    def dictionary(self, docs: DataFrame) -> DataFrame:
        """Return distinct `text` chunks per `lang`; see `prefix_free.build_chunk_dictionary`."""
        lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)).alias("lang")
        return prefix_free.build_chunk_dictionary(
            docs.select(lang, "text"), self.longest - 1, self.chunk_words
        )

    def collocations(self, docs: DataFrame) -> DataFrame:
        """Return collocations as rows of `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`.

        Words are delimited by spaces and tabs, with A-Z lowercased. A phrase occurs `a` times,
        including overlaps, among its language's `n` words. Its score is that of its lowest-scoring
        split (the first, if tied), whose two parts occur `l` and `r` times. Ranking ties are broken
        by `a`, then by the phrase's bytes.

        Texts are never truncated, and duplicate rows are counted each time. Null text is treated
        as empty, and a null language as `und`. Other columns are ignored, and empty input gives an
        empty result.
        """
        return distil(docs.sparkSession, "collocations", lambda: self._mine(docs))

    def rank(self, counts: DataFrame, totals: DataFrame) -> DataFrame:
        """Rank collocations from the `count` of each frequent `phrase` or word and totals `n`."""
        candidates = counts.withColumn("words", split("phrase", " ")).where(
            F.size("words") > 1
        )
        enclosing_count = coalesce("longer", lit(0))
        filtered_phrases = (
            _find_weakest_splits(candidates, counts)
            .join(self._enclosed(candidates), ["lang", "phrase"], "left")
            .where(
                100 * _widen_count(enclosing_count)
                < self.absorbed_percent * _widen_count(col("a"))
            )
        )
        return (
            self._leading(filtered_phrases)
            .join(totals, "lang")
            .select(
                "lang",
                col("rank").cast("bigint"),
                "phrase",
                "a",
                "l",
                "r",
                "n",
                "score",
            )
        )

    def _mine(self, docs: DataFrame) -> DataFrame:
        dictionary = checkpoint(self.dictionary(docs), "dictionary")
        counts = []
        for length in range(1, self.longest + 1):
            phrases = prefix_free.find_frequent_phrases(
                dictionary, length, self.min_count, *counts[-1:]
            )
            counts.append(checkpoint(phrases, "phrases"))
        return self.rank(
            reduce(DataFrame.union, counts),
            prefix_free.count_words_by_language(dictionary),
        )

    def _enclosed(self, candidates: DataFrame) -> DataFrame:
        """Return each subphrase with the highest count of any enclosing candidate as `longer`."""
        size = F.size("words")
        subphrases = (
            when((size > length) & (size >= start + length), _subphrase(start, length))
            for length in range(1, self.longest)
            for start in range(self.longest - length + 1)
        )
        parts = explode(array_compact(array(*subphrases))).alias("phrase")
        subphrase_counts = candidates.select("lang", "count", parts)
        return subphrase_counts.groupBy("lang", "phrase").agg(
            F.max("count").alias("longer")
        )

    def _leading(self, scored: DataFrame) -> DataFrame:
        """Take the top phrases over fewer buckets each round, so no task sorts a whole language."""
        num_buckets = task_count(scored.sparkSession)
        while True:
            bucket = pmod(xxhash64("phrase"), lit(num_buckets))
            window = Window.partitionBy("lang", bucket).orderBy(
                desc("score"), desc("a"), "phrase"
            )
            scored = scored.withColumn("rank", row_number().over(window))
            scored = scored.where(col("rank") <= self.top)
            if num_buckets == 1:
                return scored
            num_buckets = math.ceil(num_buckets / _MERGE_BATCH_SIZE)


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    split_index, size = col("cut"), F.size("words")
    splits = candidates.withColumn("cut", explode(sequence(lit(1), size - 1)))
    for name, part in (
        ("l", _subphrase(0, split_index)),
        ("r", _subphrase(split_index, size)),
    ):
        part_counts = counts.select(
            "lang", col("phrase").alias("part"), col("count").alias(name)
        )
        splits = skew_aware_join(
            splits.withColumn("part", part), part_counts, ["lang", "part"], "inner"
        )
    numerator = 2 * PERFECT_SCORE * _widen_count(col("count"))
    denominator = _widen_count(col("l")) + col("r")
    score = call_function("div", numerator, denominator).alias("score")
    return (
        splits.groupBy("lang", "phrase", col("count").alias("a"))
        .agg(F.min(struct(score, "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    )


def _subphrase(start: Column | int, length: Column | int) -> Column:
    return concat_ws(" ", F.slice("words", start + 1, length))


def _widen_count(count: Column) -> Column:
    """Cast a count to decimal so that products stay exact beyond 64 bits."""
    return count.cast("decimal(20,0)")
