"""Tests for the multi-string BWT against suffix sorting, and repeat removal against window counts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from pennytrail.llm import bwt, jobs
from pennytrail.llm.arrays import lengths_to_offsets
from pennytrail.llm.repeats import mark_repeated_words, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    make_random_text,
)
from tests.support import records, read_sample_table


def reference_remove_repeats(texts, length):
    """Map each distinct text to its removed spans and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[pos : pos + length]
        for data in encoded
        for pos in range(len(data) - length + 1)
    )
    results = {}
    for text, data in zip(texts, encoded, strict=True):
        is_removed = np.zeros(len(data), dtype=bool)
        for pos in range(len(data) - length + 1):
            is_removed[pos : pos + length] |= (
                window_counts[data[pos : pos + length]] > 1
            )
        spans = (
            np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results[text] = spans, np.frombuffer(data, np.uint8)[~is_removed].tobytes()
    return results


def assert_removal_matches_reference(spark, rows, length, **options):
    actual = records(remove_repeats(documents(spark, rows), length, **options))
    expected = reference_remove_repeats([text for _, text in rows], length)
    assert len(actual) == len(rows)
    assert_colliding_columns_preserved(actual)
    for row in actual:
        spans = [[span["start"], span["end"]] for span in row["removed"]]
        assert (spans, row["kept_bytes"]) == expected[row["text"]]


@pytest.mark.parametrize("chunk_records", [1, 7, 1000])
@pytest.mark.parametrize("alphabet", [1, 3, 600])
def test_bwt_matches_naive_suffix_sort(tmp_path, alphabet, chunk_records):
    rng = random.Random(alphabet)
    strings = [
        rng.choices(range(1, alphabet + 1), k=rng.randrange(12)) for _ in range(25)
    ]
    suffixes = sorted(
        (s[pos:], n, pos) for n, s in enumerate(strings) for pos in range(len(s) + 1)
    )
    lcp = [
        0,
        *(
            len(os.path.commonprefix([a[0], b[0]]))
            for a, b in zip(suffixes, suffixes[1:])
        ),
    ]
    offsets = lengths_to_offsets(list(map(len, strings)))
    symbols = np.array(sum(strings, []), np.uint16)
    actual = bwt.transform(symbols, offsets, tmp_path.as_uri(), chunk_records)
    assert list(actual["symbol"]) == [
        strings[n][pos - 1] if pos else 0 for _, n, pos in suffixes
    ]
    assert list(actual["lcp"]) == lcp
    matches = bwt.longest_matches(actual, offsets)
    for rank, (suffix, n, pos) in enumerate(suffixes):
        assert not suffix or matches[offsets[n] + pos] == max(lcp[rank : rank + 2])
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("pieces_per_anchor", [3, 4096])
def test_removes_repeats_from_random_texts_with_small_alphabet(
    spark, no_broadcasts, pieces_per_anchor
):
    rng = random.Random(2)
    texts = ["".join(rng.choices("aaabé", k=rng.randrange(150))) for _ in range(200)]
    assert_removal_matches_reference(
        spark, list(enumerate(texts)), 17, pieces_per_anchor=pieces_per_anchor
    )


def test_handles_edge_case_rows_and_passages_at_length_threshold(spark):
    passage = make_random_text(0, 200).encode("ascii", "ignore").decode()
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"<{passage[:400]}>"),
        (20, f"[{passage[:400]}] ({passage[500:899]})"),
        (None, f"{make_random_text(1, 20_000)}{{{passage[500:899]}}}{passage[:400]}"),
        *[(21, make_random_text(2, 100)), (22, "short twin")] * 2,
        (23, make_random_text(2, 100)[10:500] + "!"),
        (24, "x" * 400),
        (25, "y" * 401),
    ]
    assert_removal_matches_reference(spark, rows, 400)


def test_split_multibyte_character_decodes_to_replacement_character(spark):
    actual = (
        remove_repeats(documents(spark, [(1, "1abcdé"), (2, "2abcdè")]), 4)
        .sort("doc_id")
        .first()
    )
    assert (actual["kept_bytes"], actual["kept_text"]) == (b"1\xa9", "1\ufffd")


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_job_digests_match_reference(spark, small_dir):
    table = read_sample_table(small_dir, "documents").sort_by("doc_id")
    texts = table["text"].to_pylist()
    expected = reference_remove_repeats(texts, 400)
    actual = jobs.repeated_passages(spark, small_dir).sort("doc_id").collect()
    for text, row in zip(texts, actual, strict=True):
        (spans, kept_bytes), size = expected[text], len(text.encode())
        assert row[1:5] == (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )


def test_fifty_word_repeat_below_byte_threshold_is_marked_but_not_removed(spark):
    passage = [f"w{n}" for n in range(50)]
    texts = [
        f"{make_random_text(1, 70)} {' '.join(passage)} one",
        "\n".join(["two", *passage]),
    ]
    texts.append(make_random_text(2, 9000))
    rows = [
        *enumerate([*texts, " ".join(passage[2:] + ["x"] * 9), *EDGE_CASE_TEXTS]),
        (None, None),
    ]
    actual = records(remove_repeats(mark_repeated_words(documents(spark, rows))))
    marked_spans = {
        row["doc_id"]: row["repeated_words"] for row in actual if row["repeated_words"]
    }
    assert marked_spans == {
        0: [{"start": 70, "end": 120}],
        1: [{"start": 1, "end": 51}],
    }
    assert not any(row["removed"] for row in actual if row["repeated_words"])
    assert_colliding_columns_preserved(actual)
    assert mark_repeated_words(documents(spark, [])).collect() == []
