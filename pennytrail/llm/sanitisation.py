"""Information-theoretic sanitisation of personal data (Sánchez and Batet, 2016).

Masking an entity is not enough if other words in the text allow re-identification. An entity `c`
has information content `IC(c) = -log p(c)`, of which a term `t` discloses the pointwise mutual
information `PMI(c; t) = log p(c, t) / p(c) p(t)`. All probabilities are estimated from document
frequencies over the whole corpus. A term that reaches the disclosure threshold is generalised, or
redacted if its generalisation also reaches the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    format_string,
    isnotnull,
    lit,
    log,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from pennytrail.functions.relational import skew_aware_join
from pennytrail.llm.frames import (
    join_lookup,
    broadcast_if_small,
    checkpoint,
    digest,
    distil,
    document_id,
    apply_text_udf,
    unique_column_name,
    text_or_empty,
)
from pennytrail.llm.identifiers import PREFILTER_PATTERNS
from pennytrail.llm.mentions import (
    FINDINGS_TYPE,
    NAME,
    OCCURRENCES_TYPE,
    MentionExtractor,
)

# Span kind for a term that discloses an entity.
TERM = "term"
KINDS = (*PREFILTER_PATTERNS, NAME, TERM)

REDACTION_PLACEHOLDER = "[REMOVED]"


@dataclass(frozen=True)
class Sanitiser:
    """Detects and redacts personal data and the terms that could re-identify it.

    A term is risky for an entity detected by `reader` if it discloses at least `IC / alpha` and
    co-occurs with it, at any distance, in at least `min_support` distinct texts. It is then
    replaced throughout every text that mentions the entity. Texts with no mentions are unchanged.

    With `alpha` 1, only terms that never occur without the entity are risky; larger values are
    stricter. One text is not enough to distinguish a surname from any other rare word, so a term
    below `min_support` is only marked doubtful. It is kept unless it also labels a mention, such as
    a name next to its address.

    Texts are never truncated, other columns pass through, and empty input gives an empty result.
    """

    alpha: float = 1.25
    min_support: int = 2
    reader: MentionExtractor = field(default_factory=MentionExtractor)

    def find(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and the `spans` to redact for every input row, including duplicates.

        A span has a `kind`, a `start` and an exclusive `end` in code points, and a `replacement`.
        Spans are sorted by start, then in `KINDS` order. Spans of different identifiers may
        overlap. Null and empty texts have no spans.
        """

        def find_spans_per_row() -> DataFrame:
            findings = self._scan(docs)
            spans = broadcast_if_small(
                checkpoint(self._spans(docs, findings), "spans"), _estimate_span_bytes()
            )
            joined = skew_aware_join(
                findings.select("doc_id", "key"), spans, ["key"], "left"
            )
            return joined.select("doc_id", coalesce("value", array()).alias("spans"))

        return distil(docs.sparkSession, "spans", find_spans_per_row)

    def sanitise(self, docs: DataFrame) -> DataFrame:
        """Return all rows with the spans from `find` replaced in `text`. Null texts stay null.

        Overlapping spans are merged and use the first span's replacement.
        """
        spans = distil(
            docs.sparkSession, "spans", lambda: self._spans(docs, self._scan(docs))
        )
        spans_col = unique_column_name(docs, "spans")
        joined = join_lookup(
            docs, digest(text_or_empty()), spans, spans_col, _estimate_span_bytes()
        )
        affected_text = when(isnotnull(spans_col), text_or_empty())
        redacted = arrow_udf(_replace_spans, "string")(affected_text, col(spans_col))
        return joined.withColumn("text", coalesce(redacted, "text")).drop(spans_col)

    def _scan(self, docs: DataFrame) -> DataFrame:
        """Return each row's text digest (`key`) and `mentions`, plus `text` if it has mentions."""
        findings = apply_text_udf(
            self.reader.findings, from_arrow_type(FINDINGS_TYPE), "text"
        )
        key = digest(text_or_empty()).alias("key")
        text = when(size("found.mentions") > 0, text_or_empty()).alias("text")
        scanned = docs.select(document_id(), key, "text", findings.alias("found"))
        return checkpoint(scanned.select("doc_id", "key", "found.*", text), "findings")

    def _spans(self, docs: DataFrame, findings: DataFrame) -> DataFrame:
        """Return the `key` and all spans (`value`) for each distinct text with a mention."""
        texts = findings.where(size("mentions") > 0).groupBy("key", "text", "mentions")
        texts = checkpoint(texts.agg(count("*").alias("copies")), "texts")
        risky_terms = self._risky_terms(docs, findings.count(), texts)

        def build_sortable_span(
            match: Column, kind: Column, replacement: Column
        ) -> Column:
            start = match["start"].alias("start")
            end = match["end"].alias("end")
            span = struct(
                kind.alias("kind"), start, end, replacement.alias("replacement")
            )
            rank = array_position(lit(list(KINDS)), kind)
            return struct(start, rank.alias("rank"), span.alias("span"))

        locate_terms = arrow_udf(
            self.reader.occurrences, from_arrow_type(OCCURRENCES_TYPE)
        )
        mention_spans = transform(
            "mentions",
            lambda m: build_sortable_span(
                m, m["kind"], format_string("[%S]", m["kind"])
            ),
        )
        term_spans = transform(
            "terms",
            lambda t: build_sortable_span(
                t, lit(TERM), coalesce(t["broader"], lit(REDACTION_PLACEHOLDER))
            ),
        )
        return (
            texts.join(risky_terms, "key", "left")
            .withColumn("terms", locate_terms("text", "mentions", "risky", "doubtful"))
            .select(
                "key",
                sort_array(concat(mention_spans, term_spans))["span"].alias("value"),
            )
        )

    def _risky_terms(self, docs: DataFrame, n_docs: int, texts: DataFrame) -> DataFrame:
        """Return the `risky` and `doubtful` terms, including generalisations, for each `key`."""
        entity_ids = transform("mentions", lambda m: xxhash64(m["kind"], m["value"]))
        mentions = texts.select(
            "key", "copies", explode(array_distinct(entity_ids)).alias("entity")
        )
        # Entities found in exactly the same texts have the same counts. Grouping them into a cohort
        # avoids a join explosion, e.g. pairing every address in a directory with every word in it.
        entity_counts = mentions.groupBy("entity").agg(
            F.sum("copies").alias("with_entity"),
            bit_xor(xxhash64("key")).alias("cohort"),
        )
        # As together <= with_entity, a term in more documents than this cannot reach the threshold.
        max_doc_freq = ceil(n_docs * F.pow(col("with_entity") / n_docs, 1 / self.alpha))
        cohorts = skew_aware_join(mentions, entity_counts, ["entity"], "inner")
        cohorts = cohorts.select(
            "key", "cohort", "with_entity", max_doc_freq.alias("reach")
        ).distinct()
        cohorts = checkpoint(cohorts, "cohorts")

        term_counts = (
            docs.select(text_or_empty().alias("text"))
            .mapInArrow(self.reader.count_terms, "term bigint, documents bigint")
            .groupBy("term")
            .agg(F.sum("documents").alias("with_term"))
        )
        term_counts = checkpoint(term_counts, "vocabulary")
        terms = (
            texts.join(
                cohorts.groupBy("key").agg(F.max("reach").alias("widest_reach")), "key"
            )
            .withColumn(
                "terms", apply_text_udf(self.reader.terms, "array<bigint>", "text")
            )
            .select("key", "copies", "widest_reach", explode("terms").alias("term"))
        )
        candidates = (
            skew_aware_join(terms, term_counts, ["term"], "inner")
            .where(col("with_term") <= col("widest_reach"))
            .join(cohorts, "key")
            .where(col("with_term") <= col("reach"))
            .select("key", "copies", "cohort", "term", "with_entity", "with_term")
        )
        candidates = checkpoint(candidates, "candidates")

        information_content = log(lit(n_docs) / col("with_entity"))
        pmi = information_content + log(col("together") / col("with_term"))
        pairs = (
            candidates.groupBy("cohort", "term", "with_entity", "with_term")
            .agg(F.sum("copies").alias("together"), count("*").alias("support"))
            .where((pmi > 0) & (pmi >= information_content / self.alpha))
            .select(
                "cohort", "term", (col("support") >= self.min_support).alias("is_firm")
            )
        )
        flagged_terms = skew_aware_join(candidates, pairs, ["cohort", "term"], "inner")
        return flagged_terms.groupBy("key").agg(
            collect_set(when(col("is_firm"), col("term"))).alias("risky"),
            collect_set(when(~col("is_firm"), col("term"))).alias("doubtful"),
        )


def _estimate_span_bytes() -> Column:
    """Estimate the size of a row's spans in bytes."""
    return 80 * size("value")


def _replace_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    redacted = [None] * len(texts)
    for row in pc.indices_nonzero(spans.is_valid()).to_pylist():
        text, parts, cursor = texts[row].as_py(), [], 0
        for span in spans[row].as_py():
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], span["replacement"]]
            cursor = max(cursor, span["end"])
        redacted[row] = "".join([*parts, text[cursor:]])
    return pa.array(redacted, pa.string())
