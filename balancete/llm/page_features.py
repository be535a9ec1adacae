"""Extract language-independent categorical features for the nodes of page outlines."""

import re
from collections.abc import Sequence

import numpy as np

from balancete.llm.arrays import lengths_to_offsets
from balancete.llm.dom import TEXT_TAG, Node
from balancete.llm.tree_crf import Forest

# Tags grouped by their structural role in a page.
_TAG_GROUPS = (
    TEXT_TAG,
    "html body",
    "main",
    "article",
    "div section center",
    "header hgroup",
    "nav aside footer menu search dialog address",
    "form fieldset legend",
    "h1",
    "h2 h3 h4 h5 h6",
    "p blockquote pre figure figcaption",
    "ul ol dl",
    "li dt dd",
    "table tbody thead tfoot tr caption",
    "td th",
)
_TAG_TO_GROUP = {tag: i for i, group in enumerate(_TAG_GROUPS) for tag in group.split()}
_PARAGRAPH_GROUPS = [_TAG_TO_GROUP[tag] for tag in ("h1", "h2", "p", "li")]
_ASIDE_GROUPS = [_TAG_TO_GROUP[tag] for tag in ("nav", "form")]

# Keywords in class names and IDs that indicate main content or boilerplate.
_CONTENT_NAME_PATTERN = re.compile(
    r"\b(?:article|body|content|entry|main|post|prose|story|text)"
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"\b(?:ads?|top|bottom|tags|more|meta|foot|head|side|rail|cta|aside)\b"
    r"|\b(?:advert|adsby|sponsor|promo|banner|nav|menu|breadcrumb|pagin|pager|toolbar|topbar"
    r"|header|masthead|footer|contentinfo|copyright|legal|sidebar|complementary|widget|related"
    r"|recommend|popular|teaser|share|social|cookie|consent|gdpr|notice|alert|popup|modal|dialog"
    r"|newsletter|subscri|signup|login|search|comment|disqus|discuss|repl[yi]|respon[ds]e?s?\b)"
)

# Multiplier applied to a text block's content score once per enclosing boilerplate-like element.
_ASIDE_DISCOUNT = 0.05

# Exclusive upper bound on the number of categories per feature.
_CATEGORIES_PER_FEATURE = 128
N_FEATURES = 17 * _CATEGORIES_PER_FEATURE


def extract_features(pages: Sequence[Sequence[Node]]) -> tuple[Forest, np.ndarray]:
    """Return a forest of all page outlines and per-node feature indices below `N_FEATURES`."""
    metrics = _NodeMetrics(pages)
    tag = metrics.tag
    name_hint = metrics.cue
    parent = metrics.parent
    has_title = metrics.n_titles > 0
    core = metrics.core()
    title_container = metrics.headed()
    core_relation = metrics.relation_to(core)
    title_relation = metrics.relation_to(title_container)

    node_type = np.select(
        [tag == _TAG_TO_GROUP[TEXT_TAG], np.isin(tag, _PARAGRAPH_GROUPS)], [0, 1], 2
    )
    link_density = np.digitize(
        1 - metrics.plain / metrics.chars.clip(1), [0.01, 0.25, 0.5, 0.8]
    )
    text_fraction = metrics.plain / metrics.plain[metrics.root].clip(1)
    text_fraction = np.digitize(text_fraction, [0.03, 0.1, 0.3, 0.6, 0.999])
    is_core_peer = (
        (tag == tag[core])
        & (metrics.name == metrics.name[core])
        & (parent == parent[core])
    )
    columns = [
        tag * 4 + name_hint,
        tag * 2 + has_title,
        tag * 7 + core_relation,
        tag[parent] * 3 + node_type,
        (name_hint * 2 + (core_relation < 2)) * 2 + has_title,
        (metrics.looks_aside * 2 + (core_relation < 2)) * 2 + has_title,
        (core_relation * 2 + has_title) * 2 + is_core_peer,
        (core_relation * 3 + node_type) * 4 + name_hint,
        (title_relation * 3 + node_type) * 6 + text_fraction[title_container],
        (title_relation * 7 + core_relation) * 2 + (title_container == metrics.root),
        np.digitize(metrics.chars, [1, 12, 30, 80, 200, 600]) * 3 + node_type,
        link_density * 3 + node_type,
        link_density * 7 + core_relation,
        text_fraction * 3 + node_type,
        np.digitize(metrics.n_blocks, [1, 2, 3, 6, 15]) * 3 + node_type,
        (metrics.chars == metrics.chars[parent]) * 7 + core_relation,
        metrics.wording,
    ]
    return metrics.forest, np.column_stack(
        columns
    ) + _CATEGORIES_PER_FEATURE * np.arange(len(columns))


class _NodeMetrics:
    """Per-node metric arrays for a batch of pages. Counts include a node's descendants."""

    def __init__(self, pages: Sequence[Sequence[Node]]):
        nodes = [node for page in pages for node in page]
        page_sizes = [len(page) for page in pages]
        local_parent = np.array([node.parent for node in nodes])
        self.root = np.repeat(lengths_to_offsets(page_sizes)[:-1], page_sizes)
        self.forest = Forest(np.where(local_parent < 0, -1, local_parent + self.root))
        self.parent = np.maximum(self.forest.parents, self.root)

        name_to_id: dict[str, int] = {}
        self.name = np.array(
            [name_to_id.setdefault(node.names, len(name_to_id)) for node in nodes]
        )
        self.cue = np.array(list(map(_classify_names, name_to_id)))[self.name]
        self.tag = np.array([_TAG_TO_GROUP[node.tag] for node in nodes])
        self.looks_aside = (self.cue >= 2) | np.isin(self.tag, _ASIDE_GROUPS)
        self.wording = np.array([_classify_text(node.text) for node in nodes])

        node_chars = np.array([len(node.text) for node in nodes])
        non_link_chars = node_chars - [node.linked_chars for node in nodes]
        self._is_title = (non_link_chars > 0) & (
            self.tag[self.parent] == _TAG_TO_GROUP["h1"]
        )
        per_node_counts = np.column_stack(
            [node_chars, non_link_chars, node_chars > 0, self._is_title]
        )
        self.chars, self.plain, self.n_blocks, self.n_titles = self.forest.sum_below(
            per_node_counts
        ).T
        boilerplate_depth = self.forest.sum_above(self.looks_aside * 1).clip(0, 9)
        self._weight = non_link_chars**0.5 * _ASIDE_DISCOUNT**boilerplate_depth

    def core(self) -> np.ndarray:
        """Find each page's core container, scored by direct paragraph text and title proximity."""
        in_paragraph = np.isin(self.tag[self.parent], _PARAGRAPH_GROUPS)
        containers = np.where(in_paragraph, self.parent[self.parent], self.parent)
        title_boost = np.select(
            [self.n_titles > 0, self.n_titles[self.parent] > 0], [6, 2], 1
        )
        return self._best(
            np.bincount(containers, self._weight, len(containers)) * title_boost
        )

    def headed(self) -> np.ndarray:
        """Find each page's top-scoring container of a title and other text, defaulting to the root."""
        scores = np.zeros(len(self.root))
        containers = self.forest.nearest(self.n_blocks > 1)[self._is_title]
        scores[containers] = self.forest.sum_below(self._weight)[containers]
        return self._best(scores)

    def relation_to(self, reference_idx: np.ndarray) -> np.ndarray:
        """Encode each node's relation to a reference: self, ancestor, descendant, far/near before/after."""
        node_idx = np.arange(len(reference_idx))
        is_reference = (node_idx == reference_idx) * 1
        is_near = (
            self.forest.sum_above((self.parent == self.parent[reference_idx]) * 1) > 0
        )
        conditions = [
            is_reference > 0,
            self.forest.sum_below(is_reference) > 0,
            self.forest.sum_above(is_reference) > 0,
        ]
        return np.select(
            conditions, [0, 1, 2], 3 + 2 * is_near + (node_idx > reference_idx)
        )

    def _best(self, scores: np.ndarray) -> np.ndarray:
        return np.lexsort((-scores, self.root))[self.root]


def _classify_names(names: str) -> int:
    words = re.sub(r"(?<=[a-z])(?=[A-Z])|[^A-Za-z]+", " ", names).lower()
    return bool(_CONTENT_NAME_PATTERN.search(words)) + 2 * bool(
        _BOILERPLATE_NAME_PATTERN.search(words)
    )


def _classify_text(text: str) -> int:
    return 0 if not text else 1 if "©" in text else 2 if text[-1] in ".!?…。" else 3
