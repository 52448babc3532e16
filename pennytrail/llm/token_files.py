"""Store a corpus as entropy-coded token ids in files that can be decoded in parallel.

    counts.bin    corpus-wide count of each token id, as little-endian uint64
    <start>.rans  consecutive blocks; file names sort in document order
    index/        Parquet index of all blocks; written last, so it marks the folder as complete

A block holds whole documents and needs only `counts.bin` to decode. It consists of a header
(`_HEADER_FORMAT`), one `_DOCUMENT_DTYPE` record per document, the encoded ids (see `rans`), and a
CRC-32 of the preceding bytes.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from pennytrail.llm.arrays import binary_array, lengths_to_offsets, iter_text_slices
from pennytrail.llm.chunks import (
    BYTE_LEVEL,
    ChunkedEncoder,
    byte_alphabet,
    cache_per_worker,
    read_tokenizer,
)
from pennytrail.llm.frames import (
    checkpoint,
    document_id,
    partition_offsets,
    task_count,
    text_or_empty,
)
from pennytrail.llm.rans import CorruptDataError, RansCoder
from pennytrail.sources import files
from pennytrail.sources.scratch import scratch_scope

MAGIC = b"rANS"

# Target amount of text per block. A larger document gets its own block.
BLOCK_TEXT_BYTES = 4 << 20

# Header fields: magic bytes, frequency table checksum, global token offset, document count.
_HEADER_FORMAT = "<4sIQI"
_HEADER_SIZE = struct.calcsize(_HEADER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])

# Matches UTF-8 encoded ASCII and Latin-1 letters, with an optional leading space.
_LATIN_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xc3[^\x97\xb7])++")

_RAW_BLOCKS_SCHEMA = "run int, start bigint, n_tokens bigint, documents binary, ids binary, counts array<bigint>"
_INDEX_NUMERIC_COLUMNS = (
    "offset",
    "size",
    "start",
    "n_tokens",
    "first_doc_id",
    "last_doc_id",
)
_INDEX_SCHEMA = pa.schema(
    {"file": pa.string()} | dict.fromkeys(_INDEX_NUMERIC_COLUMNS, pa.int64())
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_bytes: int = BLOCK_TEXT_BYTES,
) -> None:
    """Tokenize all documents and write their token ids to a new folder at `path`.

    Documents are sorted by ascending `doc_id`, nulls first, with ties broken by text hash. `end_id`
    is appended to each, so a null or empty text produces only that id. Duplicate rows are kept and
    other columns are dropped. An empty input produces a folder with no blocks.
    """
    spark = docs.sparkSession
    source = read_tokenizer(tokenizer_path)
    if files.exists(spark, path):
        raise FileExistsError(path)
    folder = files.resolve_uri(spark, path)
    vocab_size = max(Tokenizer.from_str(source).get_vocab_size(), end_id + 1)
    # Salt the sort key with the input partition id so identical rows can span several ranges.
    partition_id = spark_partition_id()
    sort_keys = ("doc_id", xxhash64("text"), "run")
    texts = docs.select(
        document_id(), text_or_empty().alias("text"), partition_id.alias("run")
    )
    sorted_df = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("run", partition_id)
    )
    encoder = cache_per_worker(spark, _build_library_encoder, source)
    tokenize = partial(
        _tokenize,
        encoder=encoder,
        end_id=end_id,
        vocabulary=vocab_size,
        block_bytes=block_bytes,
    )
    with scratch_scope(spark):
        blocks = checkpoint(
            sorted_df.mapInArrow(tokenize, _RAW_BLOCKS_SCHEMA), "tokens"
        )
        _write_counts(blocks, folder, vocab_size)
        offsets_df = partition_offsets(blocks, "run", shift=col("n_tokens"))
        shifted_df = blocks.join(offsets_df, "run").withColumn(
            "start", col("start") + col("shift")
        )
        shifted_df = shifted_df.select("start", "n_tokens", "documents", "ids")
        index_df = shifted_df.mapInArrow(
            partial(_write_blocks, folder=folder), from_arrow_schema(_INDEX_SCHEMA)
        )
        index_df.write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index: one row per block with its file location, token range and `doc_id` range."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(f"{path}/index")


def read_token_files(
    spark: SparkSession, path: str, blocks: DataFrame | None = None
) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (token offset), `n_tokens` and `token_ids`.

    Token ids are packed as little-endian uint32. Pass a subset of the `read_index` rows as `blocks`
    to read only those blocks. A corrupt block raises `CorruptDataError`.
    """
    blocks = read_index(spark, path) if blocks is None else blocks
    read_partition = partial(_read_blocks, folder=files.resolve_uri(spark, path))
    return blocks.repartition(task_count(spark)).mapInArrow(
        read_partition, _DOCUMENTS_SCHEMA
    )


def pack_block(
    coder: RansCoder, start: int, documents: np.ndarray, token_ids: np.ndarray
) -> bytes:
    """Serialize one block to bytes."""
    header = struct.pack(_HEADER_FORMAT, MAGIC, coder.checksum, start, len(documents))
    body = b"".join([header, documents.tobytes(), coder.encode(token_ids)])
    return body + zlib.crc32(body).to_bytes(4, "little")


def unpack_block(coder: RansCoder, block: bytes) -> pa.RecordBatch:
    """Verify a block's checksums and decode it into one row per document."""
    body = block[:-4]
    if not body.startswith(MAGIC) or zlib.crc32(body) != int.from_bytes(
        block[-4:], "little"
    ):
        raise CorruptDataError("A block does not match its checksum")
    _, table_checksum, start, n_documents = struct.unpack_from(_HEADER_FORMAT, body)
    if table_checksum != coder.checksum:
        raise CorruptDataError("A block was coded with other counts")
    documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents, _HEADER_SIZE)
    token_ids = coder.decode(body[_HEADER_SIZE + documents.nbytes :])
    offsets = lengths_to_offsets(documents["n_tokens"])
    return pa.record_batch(
        {
            "doc_id": pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "token_ids": binary_array(token_ids, offsets),
        }
    )


def _build_library_encoder(source: str) -> ChunkedEncoder:
    # A Spark task has one core, but the library defaults to one thread per core on the machine.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    config = json.loads(source)
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    is_byte_level = (config["normalizer"], config["pre_tokenizer"]) == BYTE_LEVEL
    tokenize_word = tokenizer.model.tokenize
    alphabet = byte_alphabet()

    def encode(chunk: bytes) -> list[int]:
        # A single word can skip pre-tokenization, which costs twice as much as the BPE merges.
        if is_byte_level and _LATIN_WORD.fullmatch(chunk):
            return [
                token.id
                for token in tokenize_word(
                    codecs.charmap_decode(chunk, None, alphabet)[0]
                )
            ]
        return tokenizer.encode(chunk.decode(), add_special_tokens=False).ids

    return ChunkedEncoder(config, encode)


def _token_id_dtype(vocabulary: int) -> np.dtype:
    return np.min_scalar_type(vocabulary - 1)


def _tokenize(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable[[], ChunkedEncoder],
    end_id: int,
    vocabulary: int,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize a sorted partition into uncompressed blocks with partition-relative `start`."""
    start = 0
    for batch in batches:
        for texts in iter_text_slices(batch["text"], block_bytes):
            rows = batch[: len(texts)]
            batch = batch[len(texts) :]
            token_ids, offsets = encoder().encode(texts)
            token_ids = np.insert(
                token_ids.astype(_token_id_dtype(vocabulary)), offsets[1:], end_id
            )
            documents = np.empty(len(texts), _DOCUMENT_DTYPE)
            documents["doc_id"] = rows["doc_id"].fill_null(0)
            documents["has_id"] = rows["doc_id"].is_valid()
            documents["n_tokens"] = np.diff(offsets) + 1
            yield pa.record_batch(
                {
                    "run": rows["run"][:1],
                    "start": [start],
                    "n_tokens": [len(token_ids)],
                    "documents": [documents.tobytes()],
                    "ids": [token_ids.tobytes()],
                    "counts": [np.bincount(token_ids)],
                }
            )
            start += len(token_ids)


def _write_counts(blocks: DataFrame, folder: str, vocabulary: int) -> None:
    block_counts = blocks.select(posexplode("counts").alias("id", "uses")).where(
        col("uses") > 0
    )
    totals = block_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(vocabulary, dtype="<u8")
    counts[totals["id"].to_numpy()] = totals["uses"].to_numpy()
    fs, root = FileSystem.from_uri(folder)
    fs.create_dir(root)
    with fs.open_output_stream(f"{root}/counts.bin") as stream:
        stream.write(counts.tobytes())


def _read_coder(fs: FileSystem, root: str) -> RansCoder:
    with fs.open_input_stream(f"{root}/counts.bin") as stream:
        return RansCoder(np.frombuffer(stream.read(), "<u8"))


def _write_blocks(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Encode a task's blocks, write one file per contiguous range, and yield the index entries.

    Each file is written to a temporary path and renamed once complete. Task retries are idempotent
    because they write the same bytes.
    """
    fs, root = FileSystem.from_uri(folder)
    coder, entries = _read_coder(fs, root), []
    for file_name, file_blocks in groupby(
        _assign_block_files(batches), key=lambda block: block["file"]
    ):
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            for block in file_blocks:
                documents = np.frombuffer(block.pop("documents"), _DOCUMENT_DTYPE)
                token_ids = np.frombuffer(
                    block.pop("ids"), _token_id_dtype(len(coder.frequencies))
                )
                doc_ids = documents["doc_id"][documents["has_id"]].tolist() or [None]
                block |= {
                    "offset": stream.tell(),
                    "first_doc_id": doc_ids[0],
                    "last_doc_id": doc_ids[-1],
                }
                block["size"] = stream.write(
                    pack_block(coder, block["start"], documents, token_ids)
                )
                entries.append(block)
        fs.move(temp_path, f"{root}/{file_name}")
    yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)


def _assign_block_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Add a `file` name to each block, starting a new file when blocks are not contiguous."""
    file_name = expected_start = None
    for row in (row for batch in batches for row in batch.to_struct_array()):
        block = row.as_py()
        if block["start"] != expected_start:
            file_name = f"{block['start']:016d}.rans"
        expected_start = block["start"] + block["n_tokens"]
        yield block | {"file": file_name}


def _read_blocks(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(folder)
    coder = _read_coder(fs, root)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_file(f"{root}/{entry['file']}") as file:
            yield unpack_block(coder, file.read_at(entry["size"], entry["offset"]))
