"""Training and inference for the main text extractor."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import char_length, col, isnotnull, lit, octet_length

from pennytrail.llm.arrays import to_python_list
from pennytrail.llm.extraction.boosting import Tree, fit_trees, log_odds
from pennytrail.llm.extraction.dom import ROLE_BITS, SHAPE_IDS, Dom
from pennytrail.llm.extraction.features import (
    BOILERPLATE_MASK,
    inherited_roles,
    node_features,
    subtree_sums,
    trusted_roles,
)
from pennytrail.llm.extraction.layouts import PageGenerator
from pennytrail.llm.frames import hash_sample, apply_text_udf

BLOCK_SEPARATOR = "\n\n"


@dataclass(frozen=True)
class Extractor:
    """Extraction model whose boosted `trees` predict the log odds that a node holds main text."""

    trees: list[Tree]

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add `text`, the main text of the full `html`, and `n_chars`, its length in code points.

        Selected blocks are joined in document order, separated by a blank line. The text is empty
        if the page is null or has no main text. Malformed HTML is parsed on a best-effort basis,
        and duplicate rows are preserved. Existing `text` and `n_chars` columns are overwritten.
        An empty input produces an empty result.
        """
        extracted = pages.withColumn(
            "text", apply_text_udf(self.main_texts, "string", "html")
        )
        return extracted.withColumn("n_chars", char_length("text").cast("bigint"))

    def main_texts(self, pages: pa.Array) -> pa.Array:
        """Extract the main text of each page."""
        dom = Dom.of(to_python_list(pages))
        is_selected = select_content_nodes(
            dom, log_odds(self.trees, node_features(dom))
        )
        blocks = np.flatnonzero(is_selected & (dom.shape == SHAPE_IDS["text"]))
        texts = [[] for _ in range(len(pages))]
        for page, block in zip(dom.page[blocks].tolist(), blocks.tolist(), strict=True):
            texts[page].append(dom.text[block])
        return pa.array(map(BLOCK_SEPARATOR.join, texts), pa.string())


@dataclass(frozen=True)
class ExtractorTrainer:
    """Trains an `Extractor`.

    The training set consists of `made_pages` synthetic pages and a hash-based sample of at most
    `sample_pages` real pages, each no larger than `sample_page_bytes`.
    """

    made_pages: int = 1000
    sample_pages: int = 200
    sample_page_bytes: int = 256 << 10
    trees: int = 80
    depth: int = 6
    learning_rate: float = 0.4

    def fit(self, pages: DataFrame, main_text_col: str | None = None) -> Extractor:
        """Train on the `html` column of `pages`, using labels from `main_text_col` if given.

        Otherwise, labels are inferred for pages with an article or main landmark: main text is
        any text inside the landmark and outside elements marked as boilerplate. If there are no
        usable pages, only synthetic pages are used.
        """
        pages = pages.select(
            "html", (col(main_text_col) if main_text_col else lit("")).alias("main")
        )
        is_usable = (octet_length("html") <= self.sample_page_bytes) & isnotnull("main")
        sample = hash_sample(pages.where(is_usable), self.sample_pages).collect()
        examples = [
            _examples_from_main_text(
                [PageGenerator(seed).page() for seed in range(self.made_pages)]
            )
        ]
        if sample and main_text_col:
            examples.append(
                _examples_from_main_text([(row.html, row.main) for row in sample])
            )
        elif sample:
            examples.append(_examples_from_landmarks([row.html for row in sample]))
        features, labels = map(np.hstack, zip(*examples, strict=True))
        return Extractor(
            fit_trees(features, labels, self.trees, self.depth, self.learning_rate)
        )


def select_content_nodes(dom: Dom, scores: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes the total score, subject to tree constraints.

    A node can be selected only if its parent is, and an element only if at least one child is. The
    best gain per subtree is computed bottom-up, then nodes are selected top-down.
    """
    gains = scores.astype(np.float64)
    max_child_gain = np.where(dom.shape == SHAPE_IDS["text"], 0.0, -np.inf)
    roots = np.flatnonzero(dom.parent < 0)
    levels = dom.levels()
    for level in reversed(levels):
        gains[level] += np.minimum(max_child_gain[level], 0)
        np.add.at(gains, dom.parent[level], np.maximum(gains[level], 0))
        np.maximum.at(max_child_gain, dom.parent[level], gains[level])
    is_selected = np.zeros(len(gains), dtype=bool)
    is_selected[roots] = gains[roots] + np.minimum(max_child_gain[roots], 0) > 0
    for level in levels:
        parents = dom.parent[level]
        is_selected[level] = is_selected[parents] & (
            (gains[level] > 0) | (gains[level] == max_child_gain[parents])
        )
    return is_selected


def _examples_from_main_text(
    pages: Sequence[tuple[str, str]],
) -> tuple[np.ndarray, np.ndarray]:
    """Build features and labels from (HTML, main text) pairs."""
    dom = Dom.of(html for html, _ in pages)
    blocks = [{*main_text.split(BLOCK_SEPARATOR)} - {""} for _, main_text in pages]
    is_main = np.array(
        [text in blocks[page] for page, text in zip(dom.page, dom.text, strict=True)]
    )
    return node_features(dom), subtree_sums(dom, is_main) > 0


def _examples_from_landmarks(pages: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Build features and labels from pages whose landmarks unambiguously identify the main text."""
    dom = Dom.of(pages)
    trusted = trusted_roles(dom)
    roles = inherited_roles(dom, trusted) & (
        ROLE_BITS["landmark"] | ROLE_BITS["form"] | BOILERPLATE_MASK
    )
    labels = (
        subtree_sums(
            dom, (dom.shape == SHAPE_IDS["text"]) & (roles == ROLE_BITS["landmark"])
        )
        > 0
    )
    is_unambiguous = subtree_sums(dom, trusted != dom.roles) == 0
    in_labelled_page = (labels & is_unambiguous)[dom.parent < 0][dom.page]
    return node_features(dom)[:, in_labelled_page], labels[in_labelled_page]
