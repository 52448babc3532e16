"""Extraction of protected entity mentions and of terms that could re-identify those entities."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pennytrail.llm.arrays import (
    list_array,
    lengths_to_offsets,
    to_python_list,
    iter_text_slices,
)
from pennytrail.llm.identifiers import PREFILTER_PATTERNS, Identifier, find_identifiers
from pennytrail.llm.words import (
    PUNCTUATION,
    TokenizedTexts,
    normalize_words,
    word_hashes,
)

# Mention kind for matches against the configured names.
NAME = "name"

# A term missing from the taxonomy is generalised to a prefix of this length followed by "*",
# provided the term is longer than the prefix.
STEM_CHARACTERS = 3

# Context window in words. A name usually appears this close to its address or number.
LABEL_WORDS = 3

_TERM_EDGE_CHAR = rf"[^\s{re.escape(PUNCTUATION)}]"
_TERM_PATTERN = re.compile(rf"{_TERM_EDGE_CHAR}(?:\S*{_TERM_EDGE_CHAR})?")

_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_MENTION_TYPE = pa.struct({"kind": pa.string(), **_SPAN_FIELDS, "value": pa.string()})
FINDINGS_TYPE = pa.struct({"mentions": pa.list_(_MENTION_TYPE)})
OCCURRENCES_TYPE = pa.list_(pa.struct({**_SPAN_FIELDS, "broader": pa.string()}))


@dataclass(frozen=True)
class MentionExtractor:
    """Extracts entity mentions and terms from texts.

    Entities are all direct identifiers plus the words or phrases in `names` (case-insensitive).
    Every word in a text is a term, and a term ends where a mention begins. `taxonomy` maps
    lowercase terms to broader terms.
    """

    names: tuple[str, ...] = ()
    taxonomy: Mapping[str, str] = field(default_factory=dict)

    def findings(self, texts: pa.Array) -> pa.Array:
        """Return a struct with the entity `mentions` for each text."""
        mentions_by_row = self._mentions(texts)
        mention_lists = pa.array(
            [mentions_by_row.get(row, []) for row in range(len(texts))],
            pa.list_(_MENTION_TYPE),
        )
        return pa.StructArray.from_arrays([mention_lists], fields=list(FINDINGS_TYPE))

    def _mentions(self, texts: pa.Array) -> dict[int, list[Identifier]]:
        """Return entity mentions keyed by row index, omitting texts that have none."""
        mentions_by_row = defaultdict(list)
        for kind, prefilter in PREFILTER_PATTERNS.items():
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, prefilter)
            ).to_pylist():
                mentions_by_row[row] += find_identifiers(texts[row].as_py(), kind)
        if self.names:
            names_pattern = "|".join(
                map(re.escape, sorted(self.names, key=len, reverse=True))
            )
            for row, text in enumerate(to_python_list(texts)):
                for match in re.finditer(
                    rf"(?i)(?<!\w)(?:{names_pattern})(?!\w)", text
                ):
                    mentions_by_row[row].append(
                        Identifier(NAME, *match.span(), match[0].lower())
                    )
        return {row: mentions for row, mentions in mentions_by_row.items() if mentions}

    def blanked(self, texts: pa.Array) -> pa.Array:
        """Return the texts with their mentions masked by spaces."""
        masked_texts = [None] * len(texts)
        for row, mentions in self._mentions(texts).items():
            masked_texts[row] = _mask_spans(
                texts[row].as_py(), ((m.start, m.end) for m in mentions)
            )
        return pc.coalesce(pa.array(masked_texts, texts.type), texts)

    def terms(self, texts: pa.Array) -> pa.Array:
        """Return the distinct ids of the terms and broader terms in each text."""
        terms = TokenizedTexts.of(self.blanked(texts)).bare()
        broader_terms = terms.renamed(self._generalised(terms.vocabulary))
        rows, ids = [], []
        for tokens, get_ids in ((terms, _term_ids), (broader_terms, _broader_term_ids)):
            row_indices, vocab_indices = tokens.once_per_text()
            rows.append(row_indices)
            ids.append(get_ids(tokens.vocabulary)[vocab_indices])
        rows = np.concatenate(rows)
        ids = np.concatenate(ids)
        counts = np.bincount(rows, minlength=len(texts))
        return list_array(
            ids[np.argsort(rows, kind="stable")], lengths_to_offsets(counts)
        )

    def occurrences(
        self,
        texts: pa.Array,
        mentions: pa.Array,
        risky_terms: pa.Array,
        borderline_terms: pa.Array,
    ) -> pa.Array:
        """Find all spans of `risky_terms`, and of `borderline_terms` that label a mention.

        A term labels a mention if it appears capitalised within `LABEL_WORDS` words on either side.
        Each span includes its `broader` term, which is null if it is just as identifying.
        """
        occurrences_by_row = [[] for _ in range(len(texts))]
        for row in pc.indices_nonzero(risky_terms.is_valid()).to_pylist():
            spans = [
                (mention["start"], mention["end"]) for mention in mentions[row].as_py()
            ]
            matches = list(
                _TERM_PATTERN.finditer(_mask_spans(texts[row].as_py(), spans))
            )
            terms = normalize_words(
                pa.array([match[0] for match in matches], pa.string())
            )
            ids, starts = _term_ids(terms), [match.start() for match in matches]
            context_indices = (
                idx
                for next_idx in np.searchsorted(starts, [start for start, _ in spans])
                for idx in range(
                    max(next_idx - LABEL_WORDS, 0),
                    min(next_idx + LABEL_WORDS, len(ids)),
                )
            )
            label_ids = ids[
                [idx for idx in context_indices if matches[idx][0][0].isupper()]
            ]
            risky_ids, borderline_ids = (
                id_lists[row].values.to_numpy()
                for id_lists in (risky_terms, borderline_terms)
            )
            hits = np.flatnonzero(
                np.isin(ids, risky_ids)
                | np.isin(ids, np.intersect1d(borderline_ids, label_ids))
            )
            broader_terms = self._generalised(terms.take(hits))
            broader_ids = _broader_term_ids(broader_terms)
            is_identifying = np.isin(broader_ids, risky_ids) | np.isin(
                broader_ids, borderline_ids
            ) & ~np.isin(ids[hits], risky_ids)
            replacements = pc.if_else(is_identifying, None, broader_terms).to_pylist()
            for hit, replacement in zip(hits, replacements, strict=True):
                occurrences_by_row[row].append(
                    (*matches[hit].span(), replacement or None)
                )
        return pa.array(occurrences_by_row, OCCURRENCES_TYPE)

    def count_terms(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the document frequency of each term and broader term, per slice of texts."""
        for texts in (
            texts for batch in batches for texts in iter_text_slices(batch["text"])
        ):
            terms = TokenizedTexts.of(self.blanked(texts)).bare()
            broader_terms = terms.renamed(self._generalised(terms.vocabulary))
            for tokens, get_ids in (
                (terms, _term_ids),
                (broader_terms, _broader_term_ids),
            ):
                doc_counts = np.bincount(
                    tokens.once_per_text()[1], minlength=len(tokens.vocabulary)
                )
                yield pa.record_batch(
                    {"term": get_ids(tokens.vocabulary), "documents": doc_counts}
                )

    def _generalised(self, terms: pa.Array) -> pa.Array:
        terms = terms.cast(pa.string())
        taxonomy_keys = pa.array(self.taxonomy.keys(), pa.string())
        broader_terms = pa.array(self.taxonomy.values(), pa.string()).take(
            pc.index_in(terms, taxonomy_keys)
        )
        stems = pc.utf8_slice_codeunits(terms, 0, STEM_CHARACTERS)
        masked_terms = pc.binary_join_element_wise(stems, "*", "")
        return pc.coalesce(
            broader_terms, pc.if_else(pc.equal(stems, terms), "", masked_terms)
        )


def _mask_spans(text: str, spans: Iterable[tuple[int, int]]) -> str:
    parts, cursor = [], 0
    for start, end in sorted(spans):
        parts += [text[cursor:start], " " * (end - max(start, cursor))]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _term_ids(terms: pa.Array) -> np.ndarray:
    return word_hashes(terms).view(np.int64)


def _broader_term_ids(terms: pa.Array) -> np.ndarray:
    """Return separate ids for broader terms, whose counts cover texts with any narrower term."""
    return ~_term_ids(terms)
