"""Tests for spelling variant grouping against an all-pairs reference, using synthetic words."""

import random
import re
from collections import Counter
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pennytrail.llm.partenum import PartEnum
from pennytrail.llm.spelling import WORD_PATTERN, VariantGrouper, word_occurrences
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_colliding_columns
from tests.support import create_df


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_spelling_groups(words, min_length=5, min_count=3):
    counts = {
        w: n
        for w, n in Counter(words).items()
        if len(w) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(neighbours[word], key=lambda w: (-counts[w], w), default=None)
        for word in counts
    }
    parents = {
        word: parent
        for word, parent in top_neighbour.items()
        if counts.get(parent, 0) >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    )


def create_words_df(spark, words):
    return create_df(spark, "word STRING", zip(words))


def collect_spelling_groups(occurrences_df, grouper=VariantGrouper()):
    return sorted(map(tuple, grouper.group(occurrences_df).collect()))


@pytest.mark.parametrize(
    "scheme", [PartEnum(), PartEnum(2, 3), PartEnum(3, 1)], ids=str
)
def test_character_multisets_within_hamming_distance_two_share_a_signature(
    spark, scheme
):
    rng = random.Random(1)
    words = {
        "".join(rng.choices("abcdefgé😀", k=rng.randint(3, 7))) for _ in range(300)
    }
    signatures = {
        word: set(sigs)
        for word, sigs in scheme.signed(create_words_df(spark, words)).collect()
    }
    n_pruned_pairs = 0
    for left, right in combinations(words, 2):
        distance = (
            (Counter(left) - Counter(right)) + (Counter(right) - Counter(left))
        ).total()
        assert distance > 2 or signatures[left] & signatures[right]
        n_pruned_pairs += not signatures[left] & signatures[right]
    assert n_pruned_pairs > len(words) ** 2 / 5


@pytest.mark.parametrize(
    "scheme", [PartEnum(bucket_words=10**6), PartEnum(2, 2, 1)], ids=str
)
def test_dense_vocabulary_groups_match_all_pairs_reference(
    spark, no_broadcasts, scheme
):
    rng = random.Random(2)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 8))) for _ in range(1500)]
    actual = collect_spelling_groups(
        create_words_df(spark, words), VariantGrouper(1, 1, signatures=scheme)
    )
    assert actual == reference_spelling_groups(words, 1, 1)


def test_anagrams_do_not_exceed_bucket_size_limit(spark):
    words_df = create_words_df(
        spark, ["a" * 20 + "".join(suffix) for suffix in permutations("bcdefg")]
    )
    bucket_sizes_df = (
        PartEnum().buckets(words_df).where("is_shorter").groupBy("bucket").count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] <= PartEnum.bucket_words


def test_resolves_long_chains_to_root_and_breaks_ties_lexicographically(spark):
    chain = ["x" * (5 + step) for step in range(10) for _ in range(3 * 2**step)]
    tied = (
        ["house"] * 3 + ["mouse", "louse", "éouse"] * 6 + ["hoses"] * 3 + ["roses"] * 5
    )
    actual = collect_spelling_groups(
        with_colliding_columns(
            create_words_df(spark, [*chain, *tied, None, None, None])
        )
    )
    assert actual == reference_spelling_groups([*chain, *tied])
    roots = {row[0]: row[2] for row in actual}
    assert (roots["xxxxx"], roots["house"], roots["hoses"]) == (
        "x" * 14,
        "louse",
        "hoses",
    )


def test_handles_edge_case_rows(spark):
    long_word = "ab" * 20_000
    texts = [
        *EDGE_CASE_TEXTS,
        f"ÉCOLE École école écoles,écoles {long_word} {long_word}x {long_word}x",
    ]
    rows = [*enumerate(texts), *enumerate(texts), *((None, text) for text in texts)]
    tokens = re.findall(WORD_PATTERN, " ".join(text or "" for _, text in rows))
    words = [token.encode().lower().decode() for token in tokens]
    docs_df = documents(spark, rows).withColumn("word", lit("clash"))
    actual = collect_spelling_groups(word_occurrences(docs_df))
    assert actual == reference_spelling_groups(words)
    assert (long_word, f"{long_word}x") in [row[:2] for row in actual]


def test_empty_input_returns_no_groups(spark):
    assert collect_spelling_groups(word_occurrences(documents(spark, []))) == []
