"""Tests for PII detection and redaction. All addresses, numbers, names and diagnoses are fake."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest

from pennytrail.llm import jobs
from pennytrail.llm.mentions import MentionExtractor
from pennytrail.llm.sanitisation import KINDS, Sanitiser
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    make_random_text,
)
from tests.support import records, read_sample_table, values


def passes_luhn(digits):
    weighted = (
        int(d) * (1 + position % 2) for position, d in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


def reference_identifier_spans(text):
    """Return (kind, start, end) for each identifier, using a naive reference implementation."""
    rules = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": lambda candidate, digits: True,
        r"[0-9]+(\.[0-9]+){3}": lambda candidate, _: max(map(int, candidate.split(".")))
        <= 255,
        r"[0-9]([ -]?[0-9])+": lambda _, digits: 12 <= len(digits) <= 19
        and passes_luhn(digits),
        r"\+[0-9][ ().0-9-]+[0-9]": lambda _, digits: 9 <= len(digits) <= 15,
    }
    spans = sorted(
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, is_valid) in enumerate(rules.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    )
    return [(KINDS[kind_index], start, end) for start, kind_index, end in spans]


def test_identifier_spans_match_reference_on_fuzzed_text():
    rng = random.Random(1)
    fragments = [
        *"a@.-+ (_é😀٣0",
        "b.c",
        "1.2",
        "255",
        "256",
        "4111 1111 1111 1111",
        "+1 555 010",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(4000)]
    actual = MentionExtractor().findings(pa.array(texts)).field("mentions").to_pylist()
    assert {mention["kind"] for mentions in actual for mention in mentions} == set(
        KINDS[:4]
    )
    for text, mentions in zip(texts, actual, strict=True):
        assert {(m["kind"], m["start"], m["end"]) for m in mentions} == set(
            reference_identifier_spans(text)
        )


def test_personal_data_job_counts_and_hashes_identifier_spans(spark, sample_dir):
    texts = (
        read_sample_table(sample_dir, "documents").sort_by("doc_id")["text"].to_pylist()
    )
    actual = records(jobs.personal_data(spark, sample_dir).sort("doc_id"))
    for text, row in zip(texts, actual, strict=True):
        spans = [":".join(map(str, span)) for span in reference_identifier_spans(text)]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert sum(row[f"n_{kind}"] for kind in KINDS[:4]) == len(spans)
        assert set(spans) <= set(row["spans"].split(","))
        assert spans or not row["spans"]
    assert any("term:" in row["spans"] for row in actual)


def test_terms_are_kept_generalised_or_removed_by_disclosure_risk(spark, no_broadcasts):
    texts = [
        "ann@example.org has Lupus, and a zyxglider at home",
        "😀 the zyxglider and the lupus of ANN@example.org at home",
        "Bob Roe is at home with his oboe",
        "an oboe for bob roe",
        "lupus is rare",
        *(f"the flu and a cold at home {n}" for n in range(95)),
    ]
    extractor = MentionExtractor(
        names=("Bob Roe",), taxonomy={"lupus": "illness", "flu": "illness"}
    )
    docs_df = documents(spark, enumerate([*texts, *["an oboist"] * 30]))
    assert values(Sanitiser(1.5, 2, extractor).sanitise(docs_df), "text", "doc_id")[
        :6
    ] == [
        "[EMAIL] has illness, and a [REMOVED] at home",
        "😀 the [REMOVED] and the illness of [EMAIL] at home",
        "[NAME] is at home with his obo*",
        "an obo* for [NAME]",
        *texts[4:6],
    ]
    lenient_spans = values(Sanitiser(1, 2, extractor).find(docs_df), "spans", "doc_id")
    assert [(s["kind"], s["start"], s["end"]) for s in lenient_spans[1]] == [
        ("term", 6, 15),
        ("email", 33, 48),
    ]


def test_redacts_all_occurrences_of_risky_term_in_documents_with_entity(spark):
    filler = "and 😀 so on " * 20
    texts = [
        f"Zyxwell ann@example.org {filler} (ZYXWELL)",
        f"ann@example.org zyxwell {filler}",
        f"Zyxwell, {filler} ann@example.org",
        f"Zyxwell {filler}",
    ]
    docs_df = documents(spark, enumerate([*texts, *[filler] * 200]))
    assert values(Sanitiser().sanitise(docs_df), "text", "doc_id")[:4] == [
        f"[REMOVED] [EMAIL] {filler} ([REMOVED])",
        f"[EMAIL] [REMOVED] {filler}",
        f"[REMOVED], {filler} [EMAIL]",
        texts[3],
    ]


def test_redacts_name_adjacent_to_email_and_keeps_unrelated_rare_word(spark):
    texts = [
        "Zyxwell<ann@example.org> and so on and so on, a quokka and zyxwell",
        "bob@example.org has HIV",
        "and so on, bob@example.org has HIV",
    ]
    docs_df = documents(spark, enumerate([*texts, *["and so on has a"] * 200]))
    assert values(Sanitiser().sanitise(docs_df), "text", "doc_id")[:3] == [
        "[REMOVED]<[EMAIL]> and so on and so on, a quokka and [REMOVED]",
        "[EMAIL] has [REMOVED]",
        "and so on, [EMAIL] has [REMOVED]",
    ]


def test_redacts_cooccurring_term_far_from_entity(spark):
    filler = "and so on " * 20
    texts = [f"Zyxwell {filler} ann@example.org", f"ann@example.org {filler} Zyxwell"]
    docs_df = documents(spark, enumerate([*texts, *[filler] * 200]))
    assert values(Sanitiser().sanitise(docs_df), "text", "doc_id")[:2] == [
        f"[REMOVED] {filler} [EMAIL]",
        f"[EMAIL] {filler} [REMOVED]",
    ]


@pytest.mark.parametrize(("alpha", "min_support"), [(1, 1), (1.25, 1), (2, 2)])
def test_term_spans_match_brute_force_reference(
    spark, no_broadcasts, alpha, min_support
):
    rng = random.Random(2)
    vocabulary = make_random_text(2, 1500).split()
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    addresses = [f"p{n}@example.org" for n in range(25)] + [
        "a@example.org b@example.org"
    ]
    texts = []
    for _ in range(200):
        words = rng.choices(vocabulary, weights, k=50)
        for n in rng.sample(range(len(addresses)), rng.choice([0, 0, 0, 1, 2])):
            words += [addresses[n], vocabulary[-n]]
        texts.append(" ".join(rng.sample(words, len(words))))
    texts += texts[:20]

    terms = {
        text: {form for w in text.split() for form in (w, f"{w[:3]}*")}
        for text in texts
    }
    entities = {text: {word for word in text.split() if "@" in word} for text in texts}
    doc_freq = Counter(term for text in texts for term in terms[text])
    joint_freq = Counter(
        pair for text in texts for pair in product(entities[text], terms[text])
    )
    support = Counter(
        pair for text in terms for pair in product(entities[text], terms[text])
    )

    def is_risky(term, text):
        for entity in entities[text]:
            information_content = math.log(len(texts) / doc_freq[entity])
            pmi = information_content + math.log(
                joint_freq[entity, term] / doc_freq[term]
            )
            if (
                support[entity, term] >= min_support
                and pmi >= information_content / alpha
            ):
                return True
        return False

    expected = [
        (
            doc_id,
            *word.span(),
            "[REMOVED]" if is_risky(stem := f"{word[0][:3]}*", text) else stem,
        )
        for doc_id, text in enumerate(texts)
        for word in re.finditer(r"\S+", text)
        if "@" not in word[0] and is_risky(word[0], text)
    ]
    spans_df = Sanitiser(alpha, min_support).find(documents(spark, enumerate(texts)))
    assert expected
    assert expected == [
        (doc_id, span["start"], span["end"], span["replacement"])
        for doc_id, spans in enumerate(values(spans_df, "spans", "doc_id"))
        for span in spans
        if span["kind"] == "term"
    ]


def test_handles_edge_case_rows(spark):
    long_text = (
        "a" * 300_000
        + "@ "
        + "7" * 300_000
        + f".1.1.1 {make_random_text(1, 50_000)} x@example.org"
    )
    overlap_text = "call +378 282246310005 now"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        (20, overlap_text),
        (20, overlap_text),
        (20, "1.2.3.4"),
    ]
    docs_df = documents(spark, rows)
    actual = records(Sanitiser().sanitise(docs_df))
    masked = [
        long_text.replace("x@example.org", "[EMAIL]"),
        *["call [PHONE] now"] * 2,
        "[IP]",
    ]
    assert sorted(repr(row["text"]) for row in actual) == sorted(
        map(repr, EDGE_CASE_TEXTS + masked)
    )
    assert_colliding_columns_preserved(actual)
    counts = sorted(len(row["spans"]) for row in Sanitiser().find(docs_df).collect())
    assert counts == [0] * len(EDGE_CASE_TEXTS) + [1, 1, 2, 2]


@pytest.mark.parametrize("operation", [Sanitiser.find, Sanitiser.sanitise])
def test_empty_input_returns_no_rows(spark, operation):
    assert operation(Sanitiser(), documents(spark, [])).collect() == []
