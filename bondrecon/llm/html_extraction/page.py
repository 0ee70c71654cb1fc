"""Parse an HTML page into a sequence of tokens, each identifying a tag or text block and its role.

An element's *role* is a hash of its DOM path, so the same tag or text produces different tokens in
a menu and in an article. Inline tags are merged into the surrounding text.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from xxhash import xxh64_intdigest

INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q "
    "s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose content is neither parsed as markup nor rendered as page text.
RAW_TAGS = frozenset("iframe noscript script style textarea title".split())

# Tags, and keywords in class, id or role attributes, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice popup promo related share sidebar social sponsor sponsored "
    "subscribe widget".split()
)

# Open elements that a start tag implicitly closes. Any block closes <p>, and <body> closes <head>.
_IMPLIED_ENDS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "body": {"head"},
}

# Every alternative can also end at end of input, which avoids backtracking on malformed markup.
_MARKUP_RE = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)",
    re.DOTALL,
)
_NAME_ATTRS_RE = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_HIDDEN_RE = re.compile(r"""(?<![\w"'=:-])hidden\s*(?:=|/?$)|display\s*:\s*none""")
_LETTERS_RE = re.compile("[a-z]+")
_OVERLONG_CHARREF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """A block-level element, with token ``role`` for its start tag and ``role + 1`` for its end."""

    tag: str
    role: int
    parent: int
    furniture: bool
    named: bool = False


@dataclass(slots=True)
class Block:
    """The text between two block-level tags. ``linked`` counts the characters inside links."""

    text: str
    linked: int
    element: int
    token: int


class Page:
    """A parsed HTML page with its ``elements``, text ``blocks`` and ``tokens`` in document order.

    Element 0 is the document root. Malformed HTML is accepted, and missing end tags are inferred.
    """

    def __init__(self, html: str):
        self.elements = [Element("", 0, 0, False)]
        self.blocks: list[Block] = []
        self.tokens = [0]
        self._open = [0]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False

        position = 0
        while markup := _MARKUP_RE.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            closing_slash, tag, attributes = markup.groups("")
            tag = tag.lower()
            if closing_slash:
                self._end_tag(tag)
            elif tag in RAW_TAGS and not attributes.endswith("/"):
                end_tag = re.compile(f"</{tag}(?![^\\s/>])", re.IGNORECASE).search(
                    html, position
                )
                position = end_tag.start() if end_tag else len(html)
            elif tag:
                self._start_tag(tag, attributes.lower())
        self._add_text(html[position:])
        while self._open:
            self._close()

    def _add_text(self, source: str) -> None:
        text = (
            unescape(_OVERLONG_CHARREF_RE.sub(r"&#\1", source))
            if "&" in source
            else source
        )
        self._pieces.append(text)
        if self._in_link:
            self._linked += len(text.strip())

    def _start_tag(self, tag: str, attributes: str) -> None:
        attr_words = []
        is_boilerplate = tag in BOILERPLATE_TAGS
        if attributes and tag not in ("html", "body"):
            attr_words = _LETTERS_RE.findall(
                " ".join(_NAME_ATTRS_RE.findall(attributes))
            )
            use_attr_hints = tag not in ("article", "main") or attr_words[:1] == [
                "comment"
            ]
            is_boilerplate |= use_attr_hints and not BOILERPLATE_WORDS.isdisjoint(
                attr_words
            )
            is_boilerplate |= bool(_HIDDEN_RE.search(attributes))
        if tag == "a":
            self._in_link = "href" in attributes
        if (
            tag in VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            self._pieces.append("" if tag in INLINE_TAGS else " ")
        elif is_boilerplate or tag not in INLINE_TAGS or self._open_tags[tag]:
            tags_to_close = () if tag in INLINE_TAGS else _IMPLIED_ENDS.get(tag, ("p",))
            while self.elements[self._open[-1]].tag in tags_to_close:
                self._close()
            self._end_block()
            parent = self._open[-1]
            role = _hash_token(f"<{tag} {attr_words[:1]}", self.elements[parent].role)
            self._open.append(len(self.elements))
            self._open_tags[tag] += 1
            self.elements.append(
                Element(tag, role, parent, is_boilerplate, bool(attr_words))
            )
            self.tokens.append(role)

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if open_count := self._open_tags[tag]:
            self._in_link = False
            while self._open_tags[tag] == open_count:
                self._close()
        elif tag in ("p", "br"):
            self._pieces.append(" ")

    def _close(self) -> None:
        self._end_block()
        element = self.elements[self._open.pop()]
        self._open_tags[element.tag] -= 1
        self.tokens.append(element.role + 1)

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            token = _hash_token(f">{text}", self.elements[self._open[-1]].role)
            self.blocks.append(
                Block(text, min(self._linked, len(text)), self._open[-1], token)
            )
            self.tokens.append(token)
        self._pieces, self._linked = [], 0


def _hash_token(content: str, role: int) -> int:
    """Hash ``content``, seeded by ``role``, to an even integer that fits a signed 64-bit column."""
    return xxh64_intdigest(content.encode(), role) >> 2 << 1
