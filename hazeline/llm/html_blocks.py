"""Parse an HTML page into leaf text blocks, each with its path of ancestor elements.

Malformed markup is handled as browsers handle it wherever that affects the text. Parsing runs in linear time.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple
from zlib import crc32

from hazeline.tasks import register_module_by_value

register_module_by_value(__name__)

# Maps each page region to its tags and to the keywords that suggest it in a class, id or role,
# with the most common listed first.
REGIONS = {
    "content": ("article main", "article main content post entry story prose"),
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar skip",
    ),
    "header": ("header", "header masthead banner topbar logo"),
    "footer": ("footer", "footer foot copyright contentinfo legal colophon"),
    "sidebar": (
        "aside",
        "sidebar side aside widget related complementary recommended popular share social",
    ),
    "notice": (
        "dialog",
        "cookie cookies consent gdpr notice alert dialog popup modal newsletter subscribe",
    ),
    "advert": (
        "",
        "ad ads advert advertisement advertising adsbygoogle sponsor sponsored promo",
    ),
    "comments": ("", "comment comments reply replies respond responses discussion"),
    "form": ("form", "form search login signup"),
}
# Additional tags tracked in the path bitmask.
PATH_TAGS = "article main h1 h2 h3 h4 h5 h6 p div section li dl table blockquote pre figure a label address".split()
PATH_NAMES = (*(f"<{tag}>" for tag in PATH_TAGS), *REGIONS)
PATH_BITS = {name: 1 << i for i, name in enumerate(PATH_NAMES)}
BOILERPLATE_MASK = sum(PATH_BITS[region] for region in REGIONS if region != "content")
# Width of the bitmask used for feature hashing of tags and of the words in classes and ids.
NAME_BITS = 128

# HTML elements grouped by parsing and rendering behavior.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd link mark meta nobr picture q rt ruby s "
    "samp small source span strike strong sub sup svg time tt u var wbr".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes. Any other block-level tag closes an open paragraph.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"p", "li"},
    **dict.fromkeys(("dt", "dd"), {"p", "dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys(_HEADING_TAGS, {"p", *_HEADING_TAGS}),
    **dict.fromkeys((*_NON_PROSE_TAGS, "input"), set()),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TOKEN = re.compile(
    r"([^<]++|<(?![a-z/!?]))"
    r"|<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(script|style|title|textarea|noscript|iframe|noframes)(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\2\b[^>]*+>?|\Z))"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|<[^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]++|[A-Z]++")
_HIDDEN_STYLE = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
_HIDDEN_BIT = 1 << len(PATH_NAMES)
_TAG_BITS = {tag: PATH_BITS[f"<{tag}>"] for tag in PATH_TAGS} | dict.fromkeys(
    _NON_PROSE_TAGS, _HIDDEN_BIT
)
_TAG_REGIONS = {
    tag: PATH_BITS[region]
    for region, (tags, _) in REGIONS.items()
    for tag in tags.split()
}
_WORD_REGIONS = {
    word: PATH_BITS[region]
    for region, (_, words) in REGIONS.items()
    for word in words.split()
}
# Long keywords also match as substrings of concatenated words.
_LONG_WORD = re.compile("|".join(word for word in _WORD_REGIONS if len(word) >= 6))


class Element:
    """An HTML element with features derived from its own tag and attributes or inherited from its ancestors.

    ``marks`` is a bitmask of the regions it declares, and ``names`` a bitmask of its hashed tag and attribute words.
    Elements with the same ``signature`` have the same tags and classes along their entire path to the root.
    """

    def __init__(self, tag: str, attributes: str, parent: Element | None, number: int):
        # Classes on html and body describe the overall page layout, not a region.
        words, classes, self.id, hidden_bit = _parse_attributes(
            "" if tag in ("html", "body") else attributes
        )
        self.tag = tag
        self.parent = parent
        self.number = number
        self.is_named = bool(words)
        self.marks = _TAG_REGIONS.get(tag, 0)
        self.names = _name_bit(f"<{tag}")
        self.is_tagged_furniture = bool(
            self.marks & BOILERPLATE_MASK & ~PATH_BITS["form"]
        )
        for word in words:
            keyword_match = _LONG_WORD.search(word)
            self.marks |= _WORD_REGIONS.get(
                keyword_match[0] if keyword_match else word, 0
            )
            self.names |= _name_bit(word)
        self.path, self.region = (
            self.marks | hidden_bit | _TAG_BITS.get(tag, 0),
            self.marks,
        )
        self.depth = self.block_depth = self.signature = 0
        if parent:
            self.path, self.region, self.depth = (
                self.path | parent.path,
                self.marks or parent.region,
                parent.depth + 1,
            )
            self.block_depth = parent.block_depth if tag in _INLINE_TAGS else self.depth
            self.signature = hash((parent.signature, tag, classes))
            self.is_tagged_furniture |= parent.is_tagged_furniture


class Block(NamedTuple):
    """Text between two block-level tags, with HTML entities decoded and whitespace collapsed.

    ``path`` is the combined bitmask of all enclosing elements, and ``region`` holds the region bits of the innermost
    one that declares a region. ``parent`` is the sequence number of the block's parent element, and ``climb`` is the
    number of nesting levels exited since the previous block.
    """

    text: str
    path: int
    region: int
    link_share: float
    parent: int
    climb: int
    element: Element


def leaf_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, skipping scripts, styles, comments, controls and hidden elements."""
    parser = _ParserState()
    for text, _, slash, tag, attributes in map(re.Match.groups, _TOKEN.finditer(html)):
        if text:
            parser.add_text(text)
        elif slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.end_block()
    return parser.blocks


class _ParserState:
    """The stack of open elements and the text buffered for the current block."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.stack = [Element("", "", None, 0)]
        self.n_open = Counter()
        self.leaves: list[tuple[str, Element]] = []
        self.n_elements = self.last_depth = self.least_depth = 0

    def add_text(self, text: str) -> None:
        if not self.stack[-1].path & _HIDDEN_BIT:
            self.leaves.append((_decode_entities(text), self.stack[-1]))

    def open(self, tag: str, attributes: str) -> None:
        if self.stack[-1].tag == "svg" and tag != "svg":
            return
        if tag == "br":
            self.add_text(" ")
        elif tag not in _INLINE_TAGS:
            self.end_block()
            while self.stack[
                self.stack[-1].block_depth
            ].tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ("p",)):
                self._pop()
        if tag in _VOID_TAGS or tag in _NON_PROSE_TAGS and attributes.endswith("/"):
            return
        self.n_elements += 1
        self.n_open[tag] += 1
        self.stack.append(Element(tag, attributes, self.stack[-1], self.n_elements))

    def close(self, tag: str) -> None:
        """Handle an end tag. Unmatched end tags close no element, and inline end tags never end a block."""
        n_open = self.n_open[tag]
        if n_open and tag not in _INLINE_TAGS or tag == "p":
            self.end_block()
        while (
            n_open
            and self.n_open[tag] == n_open
            and (tag not in _INLINE_TAGS or self.stack[-1].tag in _INLINE_TAGS)
        ):
            self._pop()

    def end_block(self) -> None:
        if not self.leaves:
            return
        text = " ".join("".join([fragment for fragment, _ in self.leaves]).split())
        if text:
            path, link_length = -1, 0
            for fragment, element in self.leaves:
                if not fragment.isspace():
                    path &= element.path
                    link_length += (
                        len(fragment.strip()) if element.path & PATH_BITS["<a>"] else 0
                    )
            depth = self.stack[-1].block_depth
            region = self.leaves[0][1].region & path or self.stack[depth].region
            parent = self.stack[max(depth - 1, 0)].number
            levels_exited = self.last_depth - self.least_depth
            link_density = min(1.0, link_length / len(text))
            self.blocks.append(
                Block(
                    text,
                    path,
                    region,
                    link_density,
                    parent,
                    levels_exited,
                    self.stack[depth],
                )
            )
            self.last_depth = self.least_depth = depth
        self.leaves = []

    def _pop(self) -> None:
        self.n_open[self.stack.pop().tag] -= 1
        self.least_depth = min(self.least_depth, len(self.stack) - 1)


def _parse_attributes(attributes: str) -> tuple[list[str], tuple[str, ...], str, int]:
    """Return the words in class, id, role and itemprop, the class words alone, the id, and the hidden bit."""
    words = []
    classes = ()
    element_id = ""
    hidden_bit = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            attr_words = tuple(map(str.lower, _NAME_WORD.findall(value)))
            words += attr_words
            classes = attr_words if name == "class" else classes
            element_id = value if name == "id" else element_id
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            hidden_bit = _HIDDEN_BIT
    return words, classes, element_id, hidden_bit


def _name_bit(word: str) -> int:
    return 1 << crc32(word.encode()) % NAME_BITS


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integer strings with thousands of digits, which are not valid code points anyway.
        return unescape(re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text))
