"""Parse a web page into a tree of container nodes and their text blocks.

Malformed markup never raises. Omitted end tags are implied, unmatched end tags are ignored, and
elements still open at the end of the input are closed there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh64_intdigest

# HTML tags grouped by their role in a page.
LAYOUT_TAGS = frozenset(
    "article aside center div dl figure main ol section table td ul".split()
)
BLOCK_TAGS = LAYOUT_TAGS | frozenset(
    "address blockquote br caption dd details dialog dt fieldset figcaption footer form h1 h2 h3 "
    "h4 h5 h6 header hr li menu nav p pre summary th tr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
# Open elements that each start tag implicitly closes. Block tags also close an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Patterns for words in a class, id or role: reader comments, strong boilerplate indicators, weak
# indicators that may also name a topic, and words that only describe position or presentation.
_COMMENT_WORD = re.compile("replies|.*comment(?!ary).*")
_STRONG_BOILERPLATE_WORD = re.compile(
    "ads?|complementary|contentinfo|widgets?|.*nav"
    "|.*(?:advert|breadcrumb|footer|masthead|menu|navbar|pagination|popup|sidebar).*"
)
_WEAK_BOILERPLATE_WORD = re.compile(
    "(?:alert|banner|consent|cookie|navigation|newsletter|notice|promo|promotion|related|share"
    "|sharing|social|sponsor|sponsored|subscribe)s?"
)
_LAYOUT_WORD = re.compile(
    "(?:area|article|bar|block|bottom|box|button|container|form|icon|inner|item|left|link|list|main"
    "|media|outer|page|panel|post|primary|reader|right|secondary|section|signup|site|slot|stories"
    "|thread|tool|top|unit|user|wrap|wrapper)s?"
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)[\s>].*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)(?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Invalid numeric character references that can exceed Python's digit limit for int conversion.
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{1000,};?")
_MODIFIER = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")


@dataclass
class Node:
    """A container element. Its `key` is shared by the host's pages that have it at this path."""

    key: int
    parent: int = -1
    is_named: bool = False
    is_furniture: bool = False
    # Boilerplate only by name or for being a form; some sites wrap all content in such an element.
    is_doubtful: bool = False
    is_article: bool = False
    # Tag of the nearest enclosing `article` or `main`, including this node.
    within: str = ""
    has_headline: bool = False
    link_chars: int = 0
    # Child labels in document order, with consecutive duplicates removed.
    style: list[str] = field(default_factory=list)
    unnamed_children: int = 0


def _is_boilerplate_name(name: str, is_id: bool) -> bool:
    """Return whether a class, id or role name indicates boilerplate.

    Ids are often derived from headings, so in an id even a strong indicator only counts if all
    other words are boilerplate or layout words.
    """
    words = re.findall("[a-z]+", name)
    is_strong = [
        bool(_STRONG_BOILERPLATE_WORD.fullmatch(word) or _COMMENT_WORD.fullmatch(word))
        for word in words
    ]
    matches = [
        strong or _WEAK_BOILERPLATE_WORD.fullmatch(word)
        for word, strong in zip(words, is_strong)
    ]
    unmatched = (word for word, matched in zip(words, matches) if not matched)
    return (
        any(is_strong)
        and not is_id
        or any(matches)
        and all(map(_LAYOUT_WORD.fullmatch, unmatched))
    )


def _parse_attributes(attributes: str) -> tuple[list[str], bool, bool]:
    """Return the words in an element's class, id and role, whether the element is hidden, and
    whether those words indicate boilerplate."""
    values = dict(_ATTRIBUTE.findall(attributes.lower()))
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    names = [
        (name, attribute == "id")
        for attribute in ("class", "id", "role")
        for name in _MODIFIER.sub("", values.get(attribute, "")).split()
    ]
    words = [word for name, _ in names for word in re.findall("[a-z]+", name)]
    return words, is_hidden, any(_is_boilerplate_name(*name) for name in names)


class Page:
    """A parsed web page.

    `nodes` lists parents before children; `blocks` holds (node index, line of text) pairs.
    """

    def __init__(self, host: str, html: str):
        self.nodes = [Node(xxh64_intdigest(host) >> 1)]
        self.blocks: list[tuple[int, str]] = []
        self._open: list[tuple[str, int]] = [("", 0)]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []

        leading_text, *rest = _MARKUP.split(html)
        self._text(leading_text)
        for slash, tag, attributes, text in zip(
            rest[1::5], rest[2::5], rest[3::5], rest[4::5]
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        self._end_block()

    def articles(self) -> list[int]:
        return [index for index, node in enumerate(self.nodes) if node.is_article]

    def with_ancestors(self, indices: Iterable[int]) -> set[int]:
        selected = set(indices)
        for index in range(len(self.nodes) - 1, 0, -1):
            if index in selected:
                selected.add(self.nodes[index].parent)
        return selected

    def _text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", text))
        self._pieces.append(text)
        if self._n_open["a"]:
            self.nodes[self._open[-1][1]].link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append((self._open[-1][1], text))
            self._pieces.clear()

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        closed_tag = None
        while closed_tag != tag and self._n_open[tag]:
            if self._open[-1][1] != self._open[-2][1]:
                self._end_block()
            closed_tag = self._open.pop()[0]
            self._n_open[closed_tag] -= 1

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            if self._n_open["p"] and tag != "br":
                self._end("p")
            while self._open[-1][0] in IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._open[-1][0])
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        if attributes == "/" or attributes.endswith((" /", '"/', "'/")):
            return
        self._open.append((tag, self._container(tag, attributes)))
        self._n_open[tag] += 1
        if tag == "h1":
            self.nodes[self._open[-1][1]].has_headline = True

    def _container(self, tag: str, attributes: str) -> int:
        """Return the index of the node for an element's text: a new node or the enclosing one."""
        parent_index = self._open[-1][1]
        parent = self.nodes[parent_index]
        words, is_hidden, has_boilerplate_name = (
            _parse_attributes(attributes) if attributes else ((), False, False)
        )
        is_boilerplate = is_hidden or tag in BOILERPLATE_TAGS
        if tag not in BLOCK_TAGS and not is_boilerplate:
            return parent_index
        if tag in HEADING_TAGS:
            # A heading's class or id names its topic, so only an h1 gets its own node for having one.
            words = ["headline"] if words and tag == "h1" else ()
            has_boilerplate_name = False
        label = " ".join((tag, *words))
        if parent.style[-1:] != [label]:
            parent.style.append(label)
        # A header only counts as content inside an `article` or `main`.
        is_boilerplate |= tag == "header" and not parent.within
        has_boilerplate_name |= "header" in words and not parent.within
        is_boilerplate |= has_boilerplate_name and any(
            map(_COMMENT_WORD.fullmatch, words)
        )
        is_ambiguous = (has_boilerplate_name or tag == "form") and not is_boilerplate
        is_boilerplate |= is_ambiguous
        if not (is_boilerplate or words or tag in LAYOUT_TAGS):
            return parent_index

        self._end_block()
        is_article = tag in ("article", "main") and parent.within != "article"
        if not (words or is_article or is_boilerplate):
            parent.unnamed_children += 1
            label += f" {parent.unnamed_children}"
        self.nodes.append(
            Node(
                xxh64_intdigest(label, parent.key) >> 1,
                parent_index,
                is_named=bool(words),
                is_furniture=is_boilerplate,
                is_doubtful=is_ambiguous,
                is_article=is_article,
                within=tag if is_article else parent.within,
            )
        )
        return len(self.nodes) - 1
