"""Tests for the token automaton against naive BPE merging and the `tokenizers` library."""

import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from pennytrail.llm import bpe, jobs, token_files
from pennytrail.llm.automaton import TokenAutomaton
from pennytrail.llm.chunks import read_tokenizer
from pennytrail.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    load_library_tokenizer,
    make_random_text,
)
from tests.support import create_df, records, read_sample_table


def reference_merge(word, merges):
    tokens = list(word)
    for pair in merges:
        pos = 0
        while pos < len(tokens):
            if tuple(tokens[pos : pos + 2]) == pair:
                tokens[pos : pos + 2] = ["".join(pair)]
            pos += 1
    return tokens


@pytest.mark.parametrize("seed", range(40))
def test_automaton_matches_reference_merge(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        pair = tuple(rng.choices(tokens, [2.0 ** -len(token) for token in tokens], k=2))
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    automaton = TokenAutomaton({token: n for n, token in enumerate(tokens)}, merges)
    for word in map("".join, itertools.product("ab", repeat=9)):
        assert [tokens[n] for n in automaton.encode(word)] == reference_merge(
            word, merges
        )


def test_rejects_unknown_characters_and_duplicate_merges():
    with pytest.raises(ValueError, match="cannot spell"):
        TokenAutomaton({"a": 0}, []).encode("ab")
    with pytest.raises(ValueError, match="new token"):
        TokenAutomaton({"a": 0, "aa": 1}, [("a", "a")] * 2)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@pytest.mark.parametrize(
    "make_encoder", [bpe.Codec, token_files._build_library_encoder]
)
def test_chunked_encoding_matches_library_on_random_texts(name, make_encoder):
    rng = random.Random(5)
    fragments = [
        *" \n\t\r'sStTa.,<|1é×Σ\u0301\u00a0\u3000日😀",
        "  ",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    ]
    ids, offsets = make_encoder(read_tokenizer(name)).encode(pa.array(texts))
    expected = load_library_tokenizer(name).encode_batch(texts)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        e.ids for e in expected
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_encode_and_decode_match_library_on_edge_cases(spark, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, make_random_text(1, 100_000)),
        (1, "twin"),
        (1, "twin"),
    ]
    docs = documents(spark, rows).selectExpr("*", "'old' AS n_tokens")
    encoded = bpe.encode(docs, name, decoded=True)
    actual = records(encoded.withColumn("again", bpe.decode(spark, "token_ids", name)))
    tokenizer = load_library_tokenizer(name)
    assert len(actual) == len(rows)
    assert_colliding_columns_preserved(actual)
    for row in actual:
        ids = tokenizer.encode(row["text"] or "").ids
        assert (row["token_ids"], row["n_tokens"]) == (ids, len(ids))
        assert (
            row["decoded"]
            == row["again"]
            == tokenizer.decode(ids, skip_special_tokens=False)
        )
        assert name != BYTE_TOKENIZER or row["decoded"] == (row["text"] or "")


def test_decode_handles_null_unknown_and_incomplete_ids(spark):
    df = create_df(
        spark,
        "ids ARRAY<INT>",
        [(ids,) for ids in (None, [], [None], [-1], [10**6], [127])],
    )
    decoded = df.select(bpe.decode(spark, "ids", BYTE_TOKENIZER)).collect()
    assert [row[0] for row in decoded] == ["", "", None, None, None, "\ufffd"]


def test_handles_empty_input(spark):
    assert bpe.encode(documents(spark, []), WORD_TOKENIZER).collect() == []


def test_job_digests_match_library(spark, sample_dir):
    tokenizer = load_library_tokenizer(WORD_TOKENIZER)
    expected = []
    for row in read_sample_table(sample_dir, "documents").to_pylist():
        ids = tokenizer.encode(row["text"]).ids
        results = (
            np.array(ids, "<u4"),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (row["doc_id"], len(ids), *(hashlib.sha256(r).hexdigest() for r in results))
        )
    assert sorted(map(tuple, jobs.bpe_digests(spark, sample_dir).collect())) == sorted(
        expected
    )
