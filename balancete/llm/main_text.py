"""Extract the main text of web pages using a tree-structured CRF over each page's elements.

Each node is labelled as boilerplate, content, or a frame containing both. Parent-child potentials
propagate evidence through the tree, so a one-word paragraph inside an article is kept, while a
long reader comment in a comment section is dropped.
"""

from collections.abc import Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.llm import tree_crf
from balancete.llm.arrays import to_strings
from balancete.llm.dom import Node, parse_outline
from balancete.llm.page_features import N_FEATURES, extract_features
from balancete.llm.tasks import Columns, add_columns
from balancete.llm.tree_crf import Forest, TreeCRFModel

MAX_TRAINING_PAGES = 1000

_STATES = _BOILERPLATE, _FRAME, _CONTENT = range(3)
_SLICE_BYTES = 1 << 20


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> TreeCRFModel:
    """Train an extractor on pages with ``html`` and a ``main_text`` label (one block per line).

    At most ``max_pages`` pages are sampled by hash. Rows with a null in either column are skipped.
    Raises ``ValueError`` if no rows remain.
    """
    valid_pages = labelled_pages.select("html", "main_text").dropna()
    sample = (
        valid_pages.orderBy(F.xxhash64("html", "main_text")).limit(max_pages).collect()
    )
    if not sample:
        raise ValueError("There are no labelled pages to learn from")
    pages = [parse_outline(row.html) for row in sample]
    content_mask = np.concatenate(
        [_match_blocks(page, row.main_text) for page, row in zip(pages, sample)]
    )
    forest, features = extract_features(pages)
    return tree_crf.train(
        forest,
        features,
        _label_node_states(forest, content_mask),
        (N_FEATURES, len(_STATES)),
    )


def extract_main_text(
    pages: DataFrame, model: TreeCRFModel, *, keep: Sequence[str] | None = None
) -> DataFrame:
    """Extract the main ``text`` from full-page ``html`` and add it to the ``keep`` columns.

    All columns are kept by default. ``text`` contains the blocks with a content probability above
    0.5, in document order, one per line. ``confidence`` is the mean probability of the predicted
    block labels, weighted by character count. A null page or one without text yields empty text
    and null confidence. Pages are processed independently, and duplicate rows are preserved.
    """

    def extract_batch(html: pa.Array) -> Columns:
        return list(zip(*extract_pages(to_strings(html), model)))

    output_schema = "text string, confidence double"
    return add_columns(
        pages, ["html"], extract_batch, output_schema, keep, _SLICE_BYTES
    )


def extract_pages(
    html: Sequence[str], model: TreeCRFModel
) -> list[tuple[str, float | None]]:
    """Return the main text and confidence for each page in a batch."""
    pages = [parse_outline(page) for page in html]
    content_probs = (
        model.infer(*extract_features(pages)).marginals[:, _CONTENT].tolist()
    )
    results = []
    for page, (start, end) in zip(
        pages, pairwise(accumulate(map(len, pages), initial=0))
    ):
        blocks = [
            (node.text, p)
            for node, p in zip(page, content_probs[start:end])
            if node.text
        ]
        n_chars = sum(len(text) for text, _ in blocks)
        expected_correct_chars = sum(len(text) * max(p, 1 - p) for text, p in blocks)
        main_text = "\n".join(text for text, p in blocks if p > 0.5)
        results.append(
            (main_text, round(expected_correct_chars / n_chars, 4) if blocks else None)
        )
    return results


def _match_blocks(page: Sequence[Node], main_text: str) -> np.ndarray:
    """Return a mask of blocks matching lines of ``main_text``, resolving duplicates by proximity."""
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    indices_by_text: dict[str, list[int]] = {}
    for node_idx, node in enumerate(page):
        indices_by_text.setdefault(node.text, []).append(node_idx)
    candidates_per_line = [
        indices_by_text[line] for line in lines if line and line in indices_by_text
    ]
    anchor_idx = next(
        (candidates[0] for candidates in candidates_per_line if len(candidates) == 1), 0
    )
    content_mask = np.zeros(len(page), int)
    for candidates in candidates_per_line:
        anchor_idx = min(
            candidates,
            key=lambda node_idx: (content_mask[node_idx], abs(node_idx - anchor_idx)),
        )
        content_mask[anchor_idx] = 1
    return content_mask


def _label_node_states(forest: Forest, content_mask: np.ndarray) -> np.ndarray:
    """Label nodes so content starts at its blocks' lowest common ancestor, with frames above it."""
    subtree_counts = forest.sum_below(content_mask)
    page_counts = forest.sum_above(np.where(forest.parents < 0, subtree_counts, 0))
    states = np.where(subtree_counts > 0, _CONTENT, _BOILERPLATE)
    states[
        forest.parents[
            (subtree_counts == page_counts)
            & (subtree_counts > 0)
            & (forest.parents >= 0)
        ]
    ] = _FRAME
    return states
