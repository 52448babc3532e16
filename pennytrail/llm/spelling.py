"""Spelling variant clustering: maps each rare word to a frequent word at edit distance 1."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    regexp_extract_all,
    struct,
    when,
)

from pennytrail.functions.relational import skew_aware_join
from pennytrail.llm.frames import (
    checkpoint,
    distil,
    document_id,
    lower_ascii,
    task_count,
    text_or_empty,
)
from pennytrail.llm.partenum import PartEnum
from pennytrail.sources.scratch import release

WORD_PATTERN = "[A-Za-zÀ-ÿ]+"


def word_occurrences(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return one (`doc_id`, `word`) row per match of `pattern`, with ASCII letters lowercased.

    Texts are never truncated, and null or empty texts produce no rows. Input rows are not
    deduplicated, null IDs stay null, and all other columns are ignored.
    """
    tokens = explode(regexp_extract_all(text_or_empty(), lit(pattern), 0))
    words = docs.select(document_id(), tokens.alias("word"))
    return words.withColumn("word", lower_ascii(col("word")))


@dataclass(frozen=True)
class VariantGrouper:
    """Groups spelling variants with at least `min_length` code points and `min_count` occurrences.

    Two words are *neighbours* if their Levenshtein distance in code points is 1. A word's *form* is
    its most frequent neighbour, with ties broken lexicographically, provided it occurs at least
    `dominance` times as often. Following forms transitively gives the word's *root*, the canonical
    spelling of its group.
    """

    min_length: int = 5
    min_count: int = 3
    dominance: float = 2
    signatures: PartEnum = PartEnum()

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.dominance <= 1:
            raise ValueError(
                "A word needs a letter, and a form must be commoner than its variant"
            )

    def group(self, occurrences: DataFrame) -> DataFrame:
        """Return the `form`, `root`, count `n`, `n_near` and `form_n` of each distinct `word`.

        Every row is counted, including duplicates. Null words and all other columns are ignored. A
        word without a form is its own root, with null in `form` and `form_n`. There is no maximum
        word length, and empty input gives an empty result.
        """
        return distil(
            occurrences.sparkSession, "variants", lambda: self._group(occurrences)
        )

    def _group(self, occurrences: DataFrame) -> DataFrame:
        # Check the length inside the aggregate so Spark does not compute every word twice.
        n = count_if(char_length("word") >= self.min_length).alias("n")
        words = (
            occurrences.groupBy("word").agg(n).where(col("n") >= max(self.min_count, 1))
        )
        words = checkpoint(words.repartition(task_count(words.sparkSession)), "words")
        forms = checkpoint(
            self._forms(words, self.signatures.near_pairs(words)), "forms"
        )
        roots = _resolve_roots(
            forms.where(isnotnull("form")).select("word", col("form").alias("root"))
        )
        return forms.join(roots, "word", "left").select(
            "word",
            "form",
            coalesce("root", "word").alias("root"),
            "n",
            "n_near",
            "form_n",
        )

    def _forms(self, words: DataFrame, pairs: DataFrame) -> DataFrame:
        symmetric_pairs = pairs.selectExpr(
            "stack(2, word, other, other, word) AS (word, other)"
        )
        most_frequent = F.min(
            struct((-col("other_n")).alias("order"), "other", "other_n")
        )
        neighbour_stats = (
            symmetric_pairs.join(words.toDF("other", "other_n"), "other")
            .groupBy("word")
            .agg(count("*").alias("n_near"), most_frequent.alias("best"))
        )
        form = when(col("best.other_n") >= self.dominance * col("n"), col("best"))
        return words.join(neighbour_stats, "word", "left").select(
            "word",
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            form["other"].alias("form"),
            form["other_n"].alias("form_n"),
        )


def _resolve_roots(links: DataFrame) -> DataFrame:
    """Resolve each `word` to its final `root` by pointer jumping, doubling the hops each pass."""
    links = checkpoint(links.withColumn("has_moved", lit(True)), "links")
    while not links.where("has_moved").isEmpty():
        next_hops = links.select(col("word").alias("root"), col("root").alias("beyond"))
        updated = skew_aware_join(links, next_hops, ["root"], "left").select(
            "word",
            coalesce("beyond", "root").alias("root"),
            isnotnull("beyond").alias("has_moved"),
        )
        previous = links
        links = checkpoint(updated, "links")
        release(previous)
    return links.drop("has_moved")
