"""Tests for rANS entropy coding and token files. Any data corruption here is intentional."""

import zlib

import numpy as np
import pytest

from pennytrail.llm import jobs
from pennytrail.llm.jobs import BYTE_TOKENIZER
from pennytrail.llm.rans import CorruptDataError, RansCoder
from pennytrail.llm.token_files import read_index, read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_library_tokenizer,
    make_random_text,
)
from tests.support import records, read_sample_table


def generate_zipf_symbols(size):
    return np.random.default_rng(size).zipf(1.2, size) % 70_000


def build_rans_coder(symbols):
    return RansCoder(np.bincount(symbols, minlength=1))


@pytest.mark.parametrize("size", [0, 1, 255, 513, 100_003])
def test_round_trip(size):
    for symbols in (generate_zipf_symbols(size), np.full(size, 9)):
        coder = build_rans_coder(symbols)
        assert list(coder.decode(coder.encode(symbols, 7))) == list(symbols)


def test_encoded_size_is_close_to_entropy():
    symbols = generate_zipf_symbols(2_000_000)
    counts = np.bincount(symbols)
    entropy = -np.log2(counts[symbols] / len(symbols)).sum() / 8
    assert entropy < len(build_rans_coder(symbols).encode(symbols)) < 1.02 * entropy


def test_checkpoints_decode_independently_and_detect_corruption():
    symbols = generate_zipf_symbols(2560)
    coder = build_rans_coder(symbols)
    encoded = bytearray(coder.encode(symbols, 64))
    encoded[-20] ^= 1
    for checkpoint in (2, 0, 1):
        assert list(coder.decode(encoded, [checkpoint])) == list(
            symbols.reshape(4, -1)[checkpoint]
        )
    with pytest.raises(CorruptDataError):
        coder.decode(encoded, [3])


def test_encode_rejects_zero_frequency_symbol():
    with pytest.raises(ValueError, match="missing"):
        RansCoder(np.array([3, 0, 1])).encode(np.array([1]))


def test_token_files_job_matches_library_tokenizer(spark, sample_dir):
    table = read_sample_table(sample_dir, "documents").sort_by("doc_id")
    offset = 0
    expected = []
    encodings = load_library_tokenizer(BYTE_TOKENIZER).encode_batch(
        table["text"].to_pylist()
    )
    for doc_id, encoding in zip(table["doc_id"].to_pylist(), encodings, strict=True):
        token_ids = np.array([*encoding.ids, 2], "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert (
        sorted(map(tuple, jobs.coded_token_files(spark, sample_dir).collect()))
        == expected
    )


def test_handles_edge_case_rows_across_multiple_blocks(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (-4, make_random_text(1, 200_000)),
    ]
    rows += [(3, "twin")] * 2 + [
        (2**62 + n, make_random_text(n, 30)) for n in range(50)
    ]
    output_dir = tmp_path / "with space"
    write_token_files(
        documents(spark, rows), str(output_dir), BYTE_TOKENIZER, 70_000, block_bytes=500
    )
    actual = records(read_token_files(spark, str(output_dir)).sort("start"))
    encode = load_library_tokenizer(BYTE_TOKENIZER).encode
    expected = [
        (n, np.array([*encode(text or "").ids, 70_000], "<u4").tobytes())
        for n, text in rows
    ]
    assert sorted(((r["doc_id"], r["token_ids"]) for r in actual), key=repr) == sorted(
        expected, key=repr
    )
    assert [row["doc_id"] for row in actual] == [
        None,
        *sorted(n for n, _ in rows if n is not None),
    ]
    assert [row["start"] for row in actual[1:]] == list(
        np.cumsum([r["n_tokens"] for r in actual[:-1]])
    )

    block_index_df = read_index(spark, str(output_dir)).where(
        f"{2**62 + 7} BETWEEN first_doc_id AND last_doc_id"
    )
    assert 0 < read_token_files(spark, str(output_dir), block_index_df).count() < 5
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(output_dir), BYTE_TOKENIZER, 2)
    first_file = min(output_dir.glob("*.rans"))
    first_file.write_bytes(first_file.read_bytes().replace(b"\0", b"\1", 1))
    with pytest.raises(Exception, match="checksum"):
        read_token_files(spark, str(output_dir)).collect()


def test_empty_input_round_trip(spark, tmp_path):
    write_token_files(documents(spark, []), f"{tmp_path}/tokens", BYTE_TOKENIZER, 2)
    assert read_token_files(spark, f"{tmp_path}/tokens").collect() == []
