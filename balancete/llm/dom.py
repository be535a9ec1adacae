"""Parse an HTML page into a tree of block elements with text blocks as leaves.

Real pages are rarely well formed, so tags are closed as a browser would close them, and unmatched
end tags are ignored. Parsing time is linear in page length, regardless of nesting depth.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

TEXT_TAG = "#text"

_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# HTML elements that start a new text block.
_BLOCK_TAGS = _HEADING_TAGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)

# Elements whose content is not readable text, and void elements, which have no content.
_RAW_TEXT_TAGS = set("script style title textarea noscript noframes iframe".split())
_IGNORED_TAGS = set(
    "template svg select datalist button object audio video canvas".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Limit tree depth as browsers do. More deeply nested text is attached at this depth.
_MAX_DEPTH = 512

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))
        |(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
        |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")


@dataclass(slots=True)
class Node:
    """An element, or a text block if the tag is `TEXT_TAG`. Parents precede their children."""

    parent: int
    tag: str
    names: str = ""
    text: str = ""
    linked_chars: int = 0


def parse_outline(html: str) -> list[Node]:
    """Return the root node (parent -1) followed by the page's nodes in document order.

    A text block ends at a block element boundary or a line break. Entities are decoded, and
    whitespace is collapsed and trimmed. Hidden elements and controls are omitted.
    """
    builder, pos = _OutlineBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        builder.add_text(html[pos : markup.start()])
        pos = markup.end()
        closing_slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        if closing_slash:
            builder.close(tag)
        elif tag in _RAW_TEXT_TAGS:
            end_tag_pattern = re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
            pos = (
                pos
                if attributes.endswith("/")
                else end_tag_pattern.search(html, pos).start()
            )
        elif tag:
            builder.open(tag, attributes)
    builder.add_text(html[pos:])
    builder.end_block()
    return builder.nodes


@dataclass(slots=True)
class _OpenElement:
    """An element on the parser stack. ``node`` is the index of its own or enclosing block node."""

    tag: str
    node: int
    hidden: bool = False
    linked: bool = False
    inline_names: str = ""


class _OutlineBuilder:
    def __init__(self):
        self.nodes = [Node(-1, "html")]
        self._stack = [_OpenElement("", 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[tuple[str, _OpenElement]] = []

    def add_text(self, text: str) -> None:
        if text and not self._stack[-1].hidden:
            self._pieces.append((_decode_entities(text), self._stack[-1]))

    def open(self, tag: str, attribute_text: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close_from(self._depth_of(("p",)))
            tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
            if tags_to_close and self._depth_of(tags_to_close) > self._depth_of(
                scope_tags
            ):
                self._close_from(self._depth_of(tags_to_close))
            self.end_block()
        elif tag == "a":
            self.close(tag)
        elif tag == "br":
            self.end_block()
        if (
            tag in _VOID_TAGS
            or tag == "html"
            or (tag in _IGNORED_TAGS and attribute_text.endswith("/"))
        ):
            return

        names, is_hidden, is_link = _parse_attributes(attribute_text)
        parent = self._stack[-1]
        is_hidden = is_hidden or parent.hidden or tag in _IGNORED_TAGS
        element = _OpenElement(tag, parent.node, is_hidden, parent.linked or is_link)
        if tag in _BLOCK_TAGS and not is_hidden and len(self._stack) < _MAX_DEPTH:
            element.node = len(self.nodes)
            self.nodes.append(Node(parent.node, tag, names))
        else:
            element.inline_names = parent.inline_names or names
        self._depths[tag].append(len(self._stack))
        self._stack.append(element)

    def close(self, tag: str) -> None:
        depth = self._depth_of(_HEADING_TAGS if tag in _HEADING_TAGS else (tag,))
        if tag in _BLOCK_TAGS or self._stack[depth].node == self._stack[-1].node:
            self._close_from(depth)
        elif depth:
            # An inline end tag does not close block elements opened inside it.
            self._stack[depth].linked = self._stack[-1].linked = self._stack[
                depth - 1
            ].linked

    def end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if fragments and (
            text := " ".join("".join(fragment for fragment, _ in fragments).split())
        ):
            inline_names = {
                element.inline_names
                for fragment, element in fragments
                if fragment.strip()
            }
            linked_chars = sum(
                len(fragment.strip())
                for fragment, element in fragments
                if element.linked
            )
            names = inline_names.pop() if len(inline_names) == 1 else ""
            self.nodes.append(
                Node(
                    fragments[0][1].node,
                    TEXT_TAG,
                    names,
                    text,
                    min(linked_chars, len(text)),
                )
            )

    def _depth_of(self, tags) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._stack):
            element = self._stack.pop()
            self._depths[element.tag].pop()
            if element.tag in _BLOCK_TAGS:
                self.end_block()


def _parse_attributes(text: str) -> tuple[str, bool, bool]:
    """Return an element's names (class, id, etc.), whether it is hidden, and whether it is a link."""
    if not text:
        return "", False, False
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(text)
    }
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "").lower())
    )
    names = " ".join(
        attributes[name] for name in _NAMING_ATTRIBUTES if name in attributes
    )
    return names, is_hidden, "href" in attributes


def _decode_entities(text: str) -> str:
    # Very long numeric references can exceed Python's int parsing limit and are invalid anyway.
    return unescape(re.sub(r"&#\d{100,};?", "�", text)) if "&" in text else text
