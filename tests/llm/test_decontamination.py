"""Tests for containment search against the reference SQL."""

import random

import duckdb
import pytest

from pennytrail.llm import jobs, jobs_sql
from pennytrail.llm.decontamination import ContainmentSearch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    make_random_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, create_df, records, read_sample_table


def benchmark(spark, rows):
    return with_colliding_columns(create_df(spark, "item_id BIGINT, text STRING", rows))


def reference_leaks(docs, items):
    with duckdb.connect() as connection:
        connection.register("documents", docs).register("benchmark", items)
        return connection.sql(jobs_sql.BENCHMARK_LEAKS).to_arrow_table()


def test_job_matches_reference_sql(spark, sample_dir):
    expected = reference_leaks(
        *(read_sample_table(sample_dir, name) for name in ("documents", "benchmark"))
    )
    assert len(expected) > 10
    assert_same_rows(jobs.benchmark_leaks(spark, sample_dir), expected)


def test_finds_all_pairs_near_threshold_for_any_item_length(spark, no_broadcasts):
    rng = random.Random(4)
    boilerplate = "which of the following is true "
    items = [
        boilerplate * (n % 2) + make_random_text(n, size)
        for n, size in enumerate([*range(5, 40), 68, 69, 700])
    ]
    rows = []
    for n in range(600):
        words = rng.choice(items).split()
        prefix = words[: 4 + round((len(words) - 4) * rng.uniform(0.7, 0.9))]
        rows.append(
            (
                n,
                f"{boilerplate}{make_random_text(1000 + n, rng.choice([0, 500]))} {' '.join(prefix)}",
            )
        )
    docs = documents(spark, rows)
    items = benchmark(spark, enumerate(items))
    expected = reference_leaks(docs.toArrow(), items.toArrow())
    assert 200 < len(expected) < 500
    assert_same_rows(ContainmentSearch().leaks(docs, items), expected)


def test_short_and_unspaced_items_match_brute_force_search(spark):
    rng = random.Random(5)
    tokens = [*"日本語の文章", *(f" {word} " for word in "abcdef")]
    items = [rng.choices(tokens, k=1 + n % 7) for n in range(40)]
    texts = [rng.choices(tokens, k=n) + rng.choice(items) for n in range(60)]

    def get_shingles(words, width):
        return set(zip(*(words[offset:] for offset in range(width))))

    expected = {
        (doc_id, item_id)
        for item_id, item in enumerate(items)
        for item_shingles in [get_shingles(item, min(len(item), 5))]
        for doc_id, text in enumerate(texts)
        if len(item_shingles & get_shingles(text, min(len(item), 5)))
        >= 0.8 * len(item_shingles)
    }
    doc_rows, item_rows = (enumerate(map("".join, rows)) for rows in (texts, items))
    actual = ContainmentSearch().leaks(
        documents(spark, doc_rows), benchmark(spark, item_rows)
    )
    assert set(actual.select("doc_id", "item_id").collect()) == expected


def test_handles_edge_case_rows(spark):
    item = "What is seven times six, minus two?"
    contaminated_text = (
        f"{make_random_text(1, 100_000)}\nWHAT  is seven-times six minus\ttwo"
    )
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (20, "too short"), (20, "too short")]
    docs = documents(
        spark, [*clean_rows, (20, contaminated_text), (None, item), (None, item)]
    )
    items = benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (None, item),
            (2, None),
            (3, ""),
            (4, "short too"),
            (5, "?!"),
        ],
    )
    leaks = (
        ContainmentSearch()
        .leaks(docs, items)
        .select("doc_id", "item_id", "containment")
        .collect()
    )
    assert len(leaks) == 4
    assert set(leaks) == {
        (doc_id, item_id, 1.0) for doc_id in (20, None) for item_id in (1, None)
    }
    decontaminated = records(ContainmentSearch().decontaminate(docs, items))
    assert sorted((row["doc_id"], row["text"]) for row in decontaminated) == clean_rows
    assert_colliding_columns_preserved(decontaminated)


@pytest.mark.parametrize(("n_docs", "n_items"), [(0, 1), (1, 0)])
def test_handles_empty_input(spark, n_docs, n_items):
    rows = [(1, make_random_text(1, 20))]
    docs = documents(spark, rows * n_docs)
    items = benchmark(spark, rows * n_items)
    assert ContainmentSearch().decontaminate(docs, items).count() == n_docs
