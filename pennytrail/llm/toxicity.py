"""A bag-of-subwords toxicity classifier (Joulin et al. 2017; Bojanowski et al. 2017).

A word vector is the sum of its character n-gram embeddings. The word vectors of a text are averaged
and passed to a linear softmax layer. A misspelling unseen in training shares most of its n-grams
with the intended word, so it gets a similar vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64

from pennytrail.llm.arrays import (
    get_binary_buffers,
    lengths_to_offsets,
    sequence_indices,
    mix64,
    iter_text_slices,
)
from pennytrail.llm.frames import checkpoint, document_id, apply_text_udf, text_or_empty
from pennytrail.llm.words import TokenizedTexts
from pennytrail.sources.scratch import scratch_scope

TOXICITY_THRESHOLD = 0.7

NGRAM_SIZES = range(3, 7)
BUCKET_BITS = 22

# Smooth each text's average with this many extra zero vectors, so that one borderline word cannot
# get a two- or three-word text classified as toxic.
NEUTRAL_WORDS = 60

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier: one `embeddings` row per subword hash bucket, plus a softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        tokenized = TokenizedTexts.of(texts).bare()
        word_ids, embedding_ids = _lookup_subwords(tokenized.vocabulary, self.buckets)
        text_ids = sequence_indices(tokenized.lengths)
        weights = _averaging_weights(tokenized.lengths)
        # The linear layer commutes with summation, so apply it first, where there are fewest rows.
        logits = _sum_by_group(
            word_ids,
            (self.embeddings @ self.output)[embedding_ids],
            len(tokenized.vocabulary),
        )
        logits = (
            _sum_by_group(text_ids, logits[tokenized.codes], len(texts))
            * weights[:, None]
        )
        return pa.array(_softmax(logits + self.bias)[:, 1])

    def score(self, text: Column | str = "text") -> Column:
        """Return the full text's toxicity probability. Null and empty texts use only the bias."""
        return apply_text_udf(self.probabilities, "double", text)


@dataclass(frozen=True)
class ToxicityTrainer:
    """Hyperparameters and training logic for a `ToxicityModel`.

    Training runs in NumPy on a hash-based sample of at most `examples_per_class` documents per
    label, downsampled to about `sample_bytes` of text. Every n-gram bucket significantly associated
    with the toxic label gets an embedding. `sparsity` is the regularization strength, which shrinks
    uninformative embeddings toward zero.
    """

    examples_per_class: int = 8000
    sample_bytes: int = 48 << 20
    dimensions: int = 16
    steps: int = 400
    learning_rate: float = 0.05
    sparsity: float = 5e-5
    seed: int = 7

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Train on the documents whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

        Null ids and labels are ignored, texts are deduplicated, and conflicting labels resolve to
        1. With no training examples, every score is 0.5.
        """
        examples = self._sample(docs, labels)
        return self.fit_texts(
            examples["text"].combine_chunks(), examples["toxic"].to_numpy()
        )

    def fit_texts(self, texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
        """Train on in-memory examples."""
        batches = [
            TokenizedTexts.of(text_slice).bare()
            for text_slice in iter_text_slices(texts)
        ]
        offsets = lengths_to_offsets([len(batch.lengths) for batch in batches])
        buckets = self._telling_buckets(zip(batches, np.split(labels, offsets[1:-1])))
        bags = [
            _build_embedding_bags(batch, buckets, offset)
            for batch, offset in zip(batches, offsets)
        ]
        empty = np.zeros(0, dtype=np.int64)
        text_ids, embedding_ids, weights = map(
            np.concatenate, zip((empty, empty, empty), *bags, strict=True)
        )
        return ToxicityModel(
            buckets,
            *self._descend(text_ids, embedding_ids, weights, labels, len(buckets)),
        )

    def _sample(self, docs: DataFrame, labels: DataFrame) -> pa.Table:
        max_label = F.max("toxic").alias("toxic")
        doc_labels = labels.select(document_id(), col("toxic").cast("int")).dropna()
        doc_labels = doc_labels.groupBy("doc_id").agg(max_label)
        negatives, positives = (
            doc_labels.where(col("toxic") == label)
            .orderBy(xxhash64("doc_id"))
            .limit(self.examples_per_class)
            for label in (0, 1)
        )
        texts = docs.select(document_id(), text_or_empty().alias("text"))
        examples = (
            texts.join(broadcast(negatives.union(positives)), "doc_id")
            .groupBy("text")
            .agg(max_label)
        )
        with scratch_scope(docs.sparkSession):
            examples = checkpoint(examples, "examples")
            total_bytes = examples.agg(F.sum(octet_length("text"))).first()[0] or 1
            hash_fraction = pmod(xxhash64("text"), lit(1 << 30)) / (1 << 30)
            return (
                examples.where(hash_fraction < self.sample_bytes / total_bytes)
                .toArrow()
                .sort_by("text")
            )

    def _telling_buckets(
        self, batches: Iterator[tuple[TokenizedTexts, np.ndarray]]
    ) -> np.ndarray:
        """Select the buckets that are strongly overrepresented in toxic texts, using a G-test."""
        counts = np.zeros(2 << BUCKET_BITS, dtype=np.float32).reshape(2, -1)
        for tokenized, labels in batches:
            text_ids, codes = tokenized.once_per_text()
            doc_freqs = np.bincount(
                2 * codes + labels[text_ids], minlength=2 * len(tokenized.vocabulary)
            )
            doc_freqs = doc_freqs.astype(np.float32)
            for word_ids, bucket_ids in _hash_subwords(tokenized.vocabulary):
                for label in (0, 1):
                    np.add.at(
                        counts[label], bucket_ids, doc_freqs[2 * word_ids + label]
                    )
        buckets = np.flatnonzero(counts[1])
        clean_counts, toxic_counts = counts[:, buckets].astype(np.float64)
        # Null hypothesis: a subword is only twice as frequent in toxic texts as in clean ones.
        odds = (
            2
            * (counts[1].sum(dtype=np.float64) + 1)
            / (counts[0].sum(dtype=np.float64) + 1)
        )
        expected = (clean_counts + toxic_counts) * odds / (1 + odds)
        log_likelihood_ratio = toxic_counts * np.log(toxic_counts / expected)
        log_likelihood_ratio += clean_counts * np.log(
            np.maximum(clean_counts, 1) * odds / expected
        )
        log_likelihood_ratio[toxic_counts <= expected] = 0
        return buckets[log_likelihood_ratio > 4]

    def _descend(
        self,
        text_ids: np.ndarray,
        embedding_ids: np.ndarray,
        weights: np.ndarray,
        labels: np.ndarray,
        n_buckets: int,
    ) -> list[np.ndarray]:
        """Jointly train the embeddings, output layer and bias with Adam on cross-entropy loss."""
        rng = np.random.default_rng(self.seed)
        embeddings = rng.normal(0, 1e-3, (n_buckets, self.dimensions))
        output = rng.normal(0, self.dimensions**-0.5, (self.dimensions, 2))
        bias = np.zeros(2)
        parameters = [embeddings, output, bias]
        targets = np.eye(2)[labels]
        first_moments, second_moments = (
            [np.zeros_like(p) for p in parameters] for _ in range(2)
        )
        for step in range(1, self.steps + 1):
            projected = (embeddings @ output)[embedding_ids] * weights[:, None]
            errors = (
                _softmax(_sum_by_group(text_ids, projected, len(labels)) + bias)
                - targets
            )
            errors /= max(len(labels), 1)
            subword_errors = _sum_by_group(
                embedding_ids, errors[text_ids] * weights[:, None], n_buckets
            )
            norms = np.linalg.norm(embeddings, axis=1, keepdims=True) + 1e-3
            gradients = (
                subword_errors @ output.T + self.sparsity * embeddings / norms,
                embeddings.T @ subword_errors + self.sparsity * output,
                errors.sum(axis=0),
            )
            step_size = self.learning_rate * (1 - (step - 1) / self.steps)
            step_size *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for param, gradient, m, v in zip(
                parameters, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient * gradient - v)
                param -= step_size * m / (np.sqrt(v) + 1e-8)
        return parameters


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add `score` and `predicted` (1 if `score >= threshold`) to every row, including duplicates.

    Texts are never truncated, and nulls are scored as empty strings. Existing columns with these
    names are overwritten. An empty input produces an empty output.
    """
    scored = docs.withColumn("score", model.score())
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return docs.where(model.score() < threshold)


def _hash_subwords(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word ids and buckets for each n-gram size of `<word>`, then for whole long words."""
    padded_words = pc.binary_join_element_wise(
        "<", vocabulary.cast(pa.string()), ">", ""
    )
    lengths = pc.utf8_length(padded_words).to_numpy()
    utf32_bytes = (
        get_binary_buffers(padded_words)[0].tobytes().decode().encode("utf-32-le")
    )
    code_points = np.frombuffer(utf32_bytes, "<u4").astype(np.uint64)
    word_ids = sequence_indices(lengths)
    hashes = code_points * _HASH_MULTIPLIER
    word_hashes = np.zeros(len(lengths), dtype=np.uint64)
    for size in range(2, NGRAM_SIZES.stop):
        hashes = (hashes[:-1] + code_points[size - 1 :]) * _HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            within_word = word_ids[: len(hashes)] == word_ids[size - 1 :]
            ngram_word_ids = word_ids[: len(hashes)][within_word]
            ngram_hashes = hashes[within_word]
            yield ngram_word_ids, _bucket(ngram_hashes)
    np.add.at(word_hashes, ngram_word_ids, mix64(ngram_hashes))
    long_word_ids = np.flatnonzero(lengths >= NGRAM_SIZES.stop)
    yield long_word_ids, _bucket(word_hashes[long_word_ids])


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - BUCKET_BITS)).view(np.int64)


def _lookup_subwords(
    vocabulary: pa.Array, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word id and embedding id of every subword that has an embedding."""
    is_known = np.zeros(1 << BUCKET_BITS, dtype=bool)
    is_known[buckets] = True
    matched_word_ids, embedding_ids = [], []
    for word_ids, bucket_ids in _hash_subwords(vocabulary):
        matches = np.flatnonzero(is_known[bucket_ids])
        matched_word_ids.append(word_ids[matches])
        embedding_ids.append(buckets.searchsorted(bucket_ids[matches]))
    return np.concatenate(matched_word_ids), np.concatenate(embedding_ids)


def _build_embedding_bags(
    tokenized: TokenizedTexts, buckets: np.ndarray, text_offset: int
) -> tuple[np.ndarray, ...]:
    """Return text ids, embedding ids, and the weight of each embedding in its text's average."""
    word_ids, embedding_ids = _lookup_subwords(tokenized.vocabulary, buckets)
    occurrences = pa.table(
        {
            "word": tokenized.codes.astype(np.int64),
            "text": sequence_indices(tokenized.lengths),
        }
    )
    pairs = occurrences.join(
        pa.table({"word": word_ids, "row": embedding_ids}), "word", join_type="inner"
    )
    packed_keys, counts = np.unique(
        pairs["text"].to_numpy() << 32 | pairs["row"].to_numpy(), return_counts=True
    )
    text_ids = packed_keys >> 32
    return (
        text_ids + text_offset,
        packed_keys & 0xFFFFFFFF,
        counts * _averaging_weights(tokenized.lengths)[text_ids],
    )


def _averaging_weights(lengths: np.ndarray) -> np.ndarray:
    """Return each text's per-word averaging weight, scaled to be near 1 for the shortest texts."""
    return NEUTRAL_WORDS / (lengths + NEUTRAL_WORDS)


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, column, n_groups) for column in values.T], axis=1
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
