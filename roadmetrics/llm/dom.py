"""Parse a page's HTML, even if malformed, into a tree of containers and their text blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

# Container roles inferred from the markup. FURNITURE marks boilerplate.
PLAIN, FURNITURE, MAIN, ARTICLE = range(4)

# HTML elements by category. All other elements are treated as inline.
CONTAINERS = set(
    "address article aside center details dialog div dl fieldset figure footer form header main menu nav ol "
    "section table td ul".split()
)
HEADINGS = {f"h{level}": level for level in range(1, 7)}
TEXT_BLOCKS = {
    *HEADINGS,
    *"blockquote caption dd dt figcaption hr legend li p pre summary th tr".split(),
}
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())

# Maps each start tag to the open elements it implicitly closes.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "a": {"a"},
}

# Words in class, id and role attributes that indicate boilerplate, and modifiers that cancel them (e.g. "has-sidebar").
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sharing sidebar social sponsor sponsored "
    "subscribe toolbar topbar".split()
)
MODIFIER_WORDS = {"category", "has", "no", "tag", "with", "without"}
ARTICLE_WORDS = {"article", "entry", "post", "story"}

NO_HEADING = 7

# Same-label siblings beyond this limit share a node, so long tables do not produce wide trees.
DISTINCT_SIBLINGS = 32

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WRAPPER = re.compile(
    r"(article|div|form|section)\b(?!.*(banner|header|masthead))", re.IGNORECASE
)
_DIGITS = re.compile(r"\d+")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Node:
    """A container element in the page tree.

    ``key`` identifies its path in the site's tree, and ``style`` lists its child labels with
    consecutive duplicates collapsed. ``continues`` is the index of the first sibling with the same
    name when both contain paragraphs, and defaults to the node's own index.
    """

    key: int
    parent: int
    name: str
    role: int
    continues: int = 0
    heading: int = NO_HEADING
    style: list[str] = field(default_factory=list)


class Block(NamedTuple):
    """A paragraph, heading, list item or table cell, with its node index and non-link character count."""

    node: int
    text: str
    plain_chars: int


class _OpenElement(NamedTuple):
    tag: str
    node: int
    unseen: bool
    linked: bool


def signed_hash(text: str) -> int:
    """Return a signed 64-bit hash that fits Spark's bigint."""
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63


class Page:
    """A parsed page, with ``nodes`` ordered parents first and ``blocks`` in document order."""

    def __init__(self, site: str, markup: str):
        self.nodes = [Node(signed_hash(site), -1, "", PLAIN)]
        self.blocks: list[Block] = []
        self._open = [_OpenElement("", 0, False, False)]
        self._open_tags = Counter()
        self._siblings = Counter()
        self._numbers = {}
        self._pending, self._linked_chars = [], 0
        parts = _MARKUP.split(markup.removeprefix("\ufeff"))
        self._add_text(parts[0])
        for closing_slash, tag, raw_attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attributes)
            if text:
                self._add_text(text)
        self._end_block()
        self._excuse_wrappers()
        self._find_continuations()

    def _add_text(self, text: str) -> None:
        if not self._open[-1].unseen:
            if "&" in text:
                text = html.unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", text))
            self._pending.append(text)
            self._linked_chars += len(text) * self._open[-1].linked

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.blocks.append(
                    Block(
                        self._open[-1].node,
                        text,
                        max(len(text) - self._linked_chars, 0),
                    )
                )
            self._pending, self._linked_chars = [], 0

    def _start(self, tag: str, raw_attributes: str) -> None:
        if self._open[-1].tag in IMPLICITLY_CLOSED_BY.get(tag, ()):
            self._end(self._open[-1].tag)
        is_block = tag in TEXT_BLOCKS or tag in CONTAINERS
        if is_block:
            self._end("p")
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or raw_attributes.endswith("/")
            and tag in NON_TEXT_TAGS
        ):
            self._add_text(" " if tag == "br" else "")
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        _, node_index, is_hidden, in_link = self._open[-1]
        is_hidden = (
            is_hidden
            or tag in NON_TEXT_TAGS
            or bool(attributes)
            and _is_hidden(attributes)
        )
        if is_block and not is_hidden:
            node_index = self._place(node_index, tag, attributes)
        self._open.append(
            _OpenElement(tag, node_index, is_hidden, in_link or "href" in attributes)
        )
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in TEXT_BLOCKS or tag in CONTAINERS:
            self._end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._open[-1].node != self._open[-2].node:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def _place(self, parent: int, tag: str, attributes: dict[str, str]) -> int:
        """Get or create a block element's node and return its index.

        Text blocks with no class, id or role use their container's node.
        """
        names = (
            " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            ).split()
            if attributes
            else []
        )
        label = (
            " ".join([tag, *(_DIGITS.sub("", name) for name in names)])
            if names
            else tag
        )
        child_labels = self.nodes[parent].style
        index = parent
        if child_labels[-1:] != [label]:
            child_labels.append(label)
        if names or tag in CONTAINERS:
            self._siblings[parent, label] += 1
            ordinal = min(self._siblings[parent, label], DISTINCT_SIBLINGS)
            key = signed_hash(f"{self.nodes[parent].key} {ordinal} {label}")
            index = self._numbers.setdefault(key, len(self.nodes))
            if index == len(self.nodes):
                self.nodes.append(
                    Node(
                        key,
                        parent,
                        " ".join([tag, *names]),
                        self._role(tag, names),
                        index,
                    )
                )
        if tag in HEADINGS:
            self.nodes[index].heading = min(self.nodes[index].heading, HEADINGS[tag])
        return index

    def _role(self, tag: str, names: list[str]) -> int:
        boilerplate_hints = {tag} & BOILERPLATE_TAGS
        for name in names if tag not in HEADINGS else ():
            words = {word.lower() for word in _NAME_WORD.findall(name)}
            if not words & MODIFIER_WORDS:
                boilerplate_hints |= words & BOILERPLATE_WORDS - (
                    {"header"} if words & ARTICLE_WORDS else set()
                )
        # A header inside <article> or <main> holds the title, so it is not boilerplate.
        if boilerplate_hints - (
            {"header"}
            if self._open_tags["article"] or self._open_tags["main"]
            else set()
        ):
            return FURNITURE
        return (
            ARTICLE if tag == "article" else MAIN if "main" in (tag, *names) else PLAIN
        )

    def _excuse_wrappers(self) -> None:
        """Clear the boilerplate role on wrappers of ``<main>`` or of a title and paragraphs, unless named as headers."""
        has_title = [node.heading == 1 or node.role == MAIN for node in self.nodes]
        has_paragraphs = ["p" in node.style or node.role == MAIN for node in self.nodes]
        for index in reversed(range(1, len(self.nodes))):
            node = self.nodes[index]
            if (
                node.role == FURNITURE
                and has_title[index]
                and has_paragraphs[index]
                and _WRAPPER.match(node.name)
            ):
                node.role = ARTICLE if node.name.startswith("article") else PLAIN
            if node.role != FURNITURE:
                has_title[node.parent] |= has_title[index]
                has_paragraphs[node.parent] |= has_paragraphs[index]

    def _find_continuations(self) -> None:
        first_sibling_indices = {}
        for index, node in enumerate(self.nodes):
            if (" " in node.name or node.name == "section") and "p" in node.style:
                node.continues = first_sibling_indices.setdefault(
                    (node.parent, node.name), index
                )


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").lower().replace(" ", "")
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
