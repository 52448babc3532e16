"""Tests for collocation mining against naive n-gram counting, using synthetic texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from pennytrail.llm import jobs, jobs_sql
from pennytrail.llm.collocations import PhraseMiner
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_random_text,
    run_corpus_sql,
    with_colliding_columns,
)
from tests.support import assert_same_rows, create_df, settings


def reference_collocations(rows, miner):
    counts_by_lang, ranked = defaultdict(Counter), []
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for length in range(1, miner.longest + 1):
                ngrams = zip(*(words[offset:] for offset in range(length)))
                counts_by_lang["und" if lang is None else lang].update(ngrams)
    for lang, counts in counts_by_lang.items():
        n_words = sum(count for words, count in counts.items() if len(words) == 1)
        candidates = {
            " ".join(w): w
            for w, freq in counts.items()
            if len(w) > 1 and freq >= miner.min_count
        }
        scored = []
        for phrase, words in candidates.items():
            freq, splits = counts[words], [
                (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            ]
            left, right = min(splits, key=lambda split: 2_000_000 * freq // sum(split))
            superphrases = (
                w
                for p, w in candidates.items()
                if p != phrase and f" {phrase} " in f" {p} "
            )
            if all(
                100 * counts[ngram] < miner.absorbed_percent * freq
                for ngram in superphrases
            ):
                scored.append(
                    (
                        phrase,
                        freq,
                        left,
                        right,
                        n_words,
                        2_000_000 * freq // (left + right),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [
            (lang, rank, *row) for rank, row in enumerate(scored[: miner.top], 1)
        ]
    return sorted(ranked)


def make_docs(spark, rows):
    return with_colliding_columns(create_df(spark, "lang STRING, text STRING", rows))


def collect_collocations(spark, rows, miner):
    return sorted(map(tuple, miner.collocations(make_docs(spark, rows)).collect()))


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, jobs_sql.PHRASE_COLLOCATIONS)
    assert expected.num_rows > 0
    assert_same_rows(jobs.phrase_collocations(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "miner",
    [PhraseMiner(3, top=150, chunk_words=1), PhraseMiner(2, 5, chunk_words=4)],
    ids=str,
)
def test_overlaps_are_counted_once_regardless_of_chunk_boundaries(
    spark, no_broadcasts, miner
):
    rng = random.Random(3)
    fragments = [
        "a ",
        "B ",
        "é ",
        "É\t",
        "～ ",
        "😀 ",
        "new York city ",
        "york  ",
        ". ",
        "\x0b",
    ]
    rows = [
        (rng.choice("xy"), "".join(rng.choices(fragments, k=60))) for _ in range(30)
    ]
    assert collect_collocations(
        spark, rows + rows[:5], miner
    ) == reference_collocations(rows + rows[:5], miner)


def test_dictionary_deduplicates_shared_passage_at_any_offset(spark):
    rows = [
        (
            "en",
            f"{make_random_text(n, n)} {make_random_text(0, 1000)} {make_random_text(-n, 3)}",
        )
        for n in range(1, 21)
    ]
    chunks = PhraseMiner().dictionary(make_docs(spark, rows)).collect()
    n_words = sum(len(text.split()) for _, text in rows)
    assert sum(chunk["owns"] * chunk["uses"] for chunk in chunks) == n_words
    assert sum(chunk["owns"] for chunk in chunks) < n_words / 8


def test_handles_edge_case_rows(spark):
    long_texts = ["la " * 40_000, make_random_text(1, 40_000)]
    rows = [
        (lang, text)
        for lang in (None, "und", "")
        for text in EDGE_CASE_TEXTS * 15 + long_texts
    ]
    actual = collect_collocations(spark, rows, PhraseMiner())
    assert actual == reference_collocations(rows, PhraseMiner())
    assert {row[0] for row in actual} == {"und", ""}


def test_ranks_across_many_partitions_without_int64_overflow(spark):
    freq = 3 * 10**18 + 1
    counts = [
        ("x", "p", 3 * freq),
        ("x", "q", freq + 1),
        ("x", "p q", freq),
        ("x", "q p", freq - 1),
    ]
    counts = create_df(
        spark, "lang STRING, phrase STRING, count BIGINT", [*counts, ("x", "p p", 30)]
    )
    totals = create_df(spark, "lang STRING, n BIGINT", [("x", 9)])
    with settings(spark, {"spark.sql.shuffle.partitions": 70}):
        ranked = (
            PhraseMiner(top=2).rank(counts, totals).select("rank", "phrase", "score")
        )
        assert sorted(map(tuple, ranked.collect())) == [
            (1, "p q", 499_999),
            (2, "q p", 499_999),
        ]


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " ,. ")]])
def test_input_without_words_returns_no_phrases(spark, rows):
    assert collect_collocations(spark, rows, PhraseMiner()) == []
