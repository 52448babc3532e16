"""Jobs that run the corpus operators on a directory of tables and return a summary row per input.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic),
`benchmark` (item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from pennytrail.llm import bpe, sharding, token_files
from pennytrail.llm.collocations import PhraseMiner
from pennytrail.llm.decontamination import ContainmentSearch
from pennytrail.llm.extraction import ExtractorTrainer
from pennytrail.llm.frames import read_table, text_or_empty
from pennytrail.llm.identifiers import PREFILTER_PATTERNS
from pennytrail.llm.jaccard_join import JaccardJoin
from pennytrail.llm.kd_index import KDIndex, quantise_vectors
from pennytrail.llm.permutation_index import PermutationIndex
from pennytrail.llm.repeats import mark_repeated_words, remove_repeats
from pennytrail.llm.sanitisation import Sanitiser
from pennytrail.llm.spelling import VariantGrouper, word_occurrences
from pennytrail.llm.toxicity import ToxicityTrainer, score_toxicity
from pennytrail.sources.scratch import new_scratch_path

__all__ = [
    "benchmark_leaks",
    "bpe_digests",
    "coded_token_files",
    "exact_top_vectors",
    "hilbert_shards",
    "main_texts",
    "near_duplicate_classes",
    "nearest_vectors",
    "personal_data",
    "phrase_collocations",
    "repeated_passages",
    "spelling_variants",
    "toxicity_scores",
]

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    every: int = 20,
    k: int = 20,
    recall: float = 0.95,
) -> DataFrame:
    """Find approximate top-`k` neighbours by inner product for ids divisible by `every`."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % every == 0)
    return PermutationIndex.build(vectors).search(queries, k, recall)


def hilbert_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 24
) -> DataFrame:
    """Write the documents to shards and return their shard assignments.

    Shards have equal row counts and are clustered by source, language and length.
    """
    path = f"{output_dir or new_scratch_path(spark, 'output')}/shards"
    docs = read_table(spark, data_dir, "documents")
    return sharding.write_shards(
        docs, path, ("source", "lang", "n_chars"), shards
    ).select(
        "doc_id",
        sharding.row_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with a third of the labels `held_out`, then score all documents."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    scored = score_toxicity(docs, ToxicityTrainer().fit(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, dropping menus, ads, comments and other boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    return (
        ExtractorTrainer()
        .fit(pages)
        .extract(pages)
        .select("page_id", "url", "text", "n_chars")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and fingerprint each document's identifiers, and list all spans to be sanitised."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    annotated = Sanitiser().find(read_table(spark, data_dir, "documents"))
    return annotated.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PREFILTER_PATTERNS
        ),
        sha2(format_spans(filter_spans(*PREFILTER_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def coded_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = BYTE_TOKENIZER,
    end_id: int = 2,
) -> DataFrame:
    """Write entropy-coded token ids, then read back each document's location and checksum."""
    path = f"{output_dir or new_scratch_path(spark, 'output')}/tokens"
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), path, tokenizer, end_id
    )
    tokens = token_files.read_token_files(spark, path)
    return tokens.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the long repeated passages in each document and hash the remaining text.

    `n_repeated_words` counts the words in repeated 50-word passages, regardless of their length in
    bytes.
    """
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    n_words = aggregate(
        "repeated_words", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_repeats(
        mark_repeated_words(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        n_words.cast("bigint").alias("n_repeated_words"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (document, benchmark item) pairs where the document contains the item."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return ContainmentSearch().leaks(docs, items)


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer: str = WORD_TOKENIZER
) -> DataFrame:
    """Encode and decode each document, and report its token count and digests of both results."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(docs, tokenizer, packed=True, decoded=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and the number of documents linked to it."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus to the more frequent spelling it is likely a variant of."""
    return VariantGrouper().group(
        word_occurrences(read_table(spark, data_dir, "documents"))
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collocations with the highest association scores in each language."""
    return PhraseMiner().collocations(read_table(spark, data_dir, "documents"))


def exact_top_vectors(
    spark: SparkSession, data_dir: str, every: int = 20, k: int = 20, steps: int = 64
) -> DataFrame:
    """Quantise the vectors and find the exact top-`k` neighbours for ids divisible by `every`."""
    vectors = quantise_vectors(read_table(spark, data_dir, "embeddings"), steps)
    return KDIndex.build(vectors).search(vectors.where(col("vec_id") % every == 0), k)
