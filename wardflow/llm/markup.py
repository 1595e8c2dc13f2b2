"""Parse HTML, including malformed markup, into block-level elements and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest

# Tags that end one block of text and start another.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu "
    "nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Tags that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open tags that each start tag implicitly closes. Any block tag closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Layout tags that are identified by sibling index when they have no class or id.
_NUMBERED_TAGS = frozenset({"div", "table", "tr", "td"})
# Tags, and keywords in class, id and role attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object option select svg template "
    "video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising breadcrumb breadcrumbs byline comment "
    "comments consent contentinfo cookie cookies disqus footer gdpr header login masthead nav "
    "navbar newsletter pager pagination popup promo sidebar signup sponsor sponsored subscribe "
    "toolbar topbar".split()
)
# Keywords that usually indicate boilerplate but can also be the topic of an article section.
_AMBIGUOUS_WORDS = frozenset(
    "alert banner complementary dialog discussion menu modal navigation notice related replies "
    "reply respond search share sharing social widget".split()
)
# Generic words that are ignored when classifying a name.
_FILLER_WORDS = frozenset(
    "area article articles bar block bottom box buttons container content inline item links list "
    "main page panel post posts reader section site slot stories top user wrap wrapper".split()
)
_CONTENT_WORDS = frozenset({"article", "entry", "post", "story"})
# Classes with these prefixes describe an element's state or topic, not its purpose.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE = re.compile(
    r"class|id\s*=|role|hidden|style|itemprop", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element spanning the text blocks from ``first`` to ``end`` (exclusive).

    ``role`` hashes its path from the root, and ``shape`` hashes that path without sibling indices.
    ``kind`` is its markup-based classification: "article", "main", "header", "furniture"
    (boilerplate), "suspect" (its name indicates boilerplate), "doubtful" (its name could also be
    a topic) or an empty string.
    """

    tag: str
    kind: str
    role: int
    shape: int
    parent: Element | None
    first: int
    end: int = 0
    children: dict[str, int] = field(default_factory=dict)


@dataclass(eq=False, slots=True)
class Block:
    """A contiguous block of text. ``plain`` is the number of characters outside links."""

    place: int
    text: str
    plain: int
    token: int
    element: Element


class Page:
    """A parsed page, with its ``elements``, ``blocks`` and ``tokens`` in document order.

    A token represents a start tag (the element's ``role`` hash), an end tag (the bitwise
    complement of that hash) or a text block (a hash of its text, seeded with the ``role``).
    """

    def __init__(self, html: str) -> None:
        self.elements = [Element("", "", 0, 0, None, 0)]
        self.blocks: list[Block] = []
        self.tokens: list[int] = []
        self._current = self.elements[0]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._in_link = False
        self._after_break = False
        self._muted_tag, self._muted_depth, self._muted_in = "", 0, self._current

        position = 0
        for match in _MARKUP.finditer(html):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            _, closing, tag, attributes = match.groups()
            if closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._add_text(html[position:])
        self._end_block()
        while self._current.parent:
            self._close()
        self._current.end = len(self.blocks)

    def _add_text(self, raw: str) -> None:
        if not self._muted_depth:
            text = (
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            self._pieces.append(text)
            self._linked += len(text) * self._in_link
            self._after_break = self._after_break and text.isspace()

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                token = _hash(text, self._current.role)
                non_link_chars = max(len(text) - self._linked, 0)
                self.blocks.append(
                    Block(len(self.blocks), text, non_link_chars, token, self._current)
                )
                self.tokens.append(token)
            self._pieces, self._linked = [], 0

    def _start_tag(self, tag: str, attributes: str) -> None:
        relevant_attrs = (
            attributes if attributes and _RELEVANT_ATTRIBUTE.search(attributes) else ""
        )
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close()
            if tag not in _VOID_TAGS:
                self._open(tag, *_classify_element(tag, relevant_attrs))
        elif tag == "br":
            # A single line break is whitespace; two in a row start a new paragraph.
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS:
            self._in_link = self._in_link or (
                tag == "a" and "href" in attributes.lower()
            )
            if attributes.endswith("/"):
                return
            if self._muted_depth:
                self._muted_depth += tag == self._muted_tag
            elif _classify_element(tag, relevant_attrs)[1] == "furniture":
                self._muted_tag, self._muted_depth, self._muted_in = (
                    tag,
                    1,
                    self._current,
                )

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            target_depth = self._open_tags[tag] - 1
            while 0 <= target_depth < self._open_tags[tag]:
                self._close()
        else:
            self._in_link = self._in_link and tag != "a"
            self._muted_depth -= bool(self._muted_depth) and tag == self._muted_tag

    def _open(self, tag: str, name: str, kind: str) -> None:
        parent = self._current
        path_segment = f"{tag}.{name}"
        shape_hash = _hash(path_segment, parent.shape)
        if not name and tag in _NUMBERED_TAGS:
            parent.children[tag] = parent.children.get(tag, 0) + 1
            path_segment += str(parent.children[tag])
        path_hash = _hash(path_segment, parent.role)
        self._current = Element(
            tag, kind, path_hash, shape_hash, parent, len(self.blocks)
        )
        self.elements.append(self._current)
        self.tokens.append(path_hash)
        self._open_tags[tag] += 1

    def _close(self) -> None:
        element = self._current
        element.end = len(self.blocks)
        self.tokens.append(~element.role)
        self._open_tags[element.tag] -= 1
        if element is self._muted_in:
            self._muted_depth = 0
        self._current, self._in_link = element.parent, False


def _hash(text: str, seed: int) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def is_boilerplate_label(text: str) -> bool:
    """Return whether a heading is just a boilerplate label, such as "Advertisement"."""
    return _is_boilerplate_name(text, may_be_topic=True)


def _split_name(name: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD.findall(name)}


def _is_boilerplate_name(name: str, may_be_topic: bool) -> bool:
    """Return whether a name indicates boilerplate, ignoring filler words.

    There are two signals: the name contains a boilerplate keyword, or it consists only of
    boilerplate and ambiguous keywords. A class or role needs either; an id or heading
    (``may_be_topic``) needs both.
    """
    words = _split_name(name) - _FILLER_WORDS
    signals = (
        words & _BOILERPLATE_WORDS,
        words and words <= _BOILERPLATE_WORDS | _AMBIGUOUS_WORDS,
    )
    return all(signals) if may_be_topic else any(signals)


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, str]:
    """Return an element's name, stripped of page-specific numbers, and its kind."""
    if tag in ("html", "body"):
        return "", ""
    values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    if tag in HEADINGS:
        # Ignore a heading's id, which is an anchor generated from its text.
        values.pop("id", None)
    identifiers = [
        (key, name)
        for key in ("class", "id", "role")
        for name in values.get(key, "").split()
    ]
    identifiers = [
        (key, name)
        for key, name in identifiers
        if not name.startswith(_MODIFIER_PREFIXES)
    ]
    names = [name for _, name in identifiers]
    words = _split_name(" ".join(names))
    hints = words & (_BOILERPLATE_WORDS | _AMBIGUOUS_WORDS) | {tag} & {"header", "form"}
    is_hidden = "hidden" in values or _INVISIBLE.search(values.get("style", ""))
    if is_hidden or tag in _BOILERPLATE_TAGS:
        kind = "furniture"
    elif hints == {"header"}:
        kind = "" if words & _CONTENT_WORDS else "header"
    elif tag == "main" or values.get("role") == "main":
        kind = "main"
    elif hints:
        is_unambiguous = tag in hints or any(
            _is_boilerplate_name(name, key == "id") for key, name in identifiers
        )
        kind = "suspect" if is_unambiguous else "doubtful"
    else:
        kind = (
            "article"
            if tag == "article" or values.get("itemprop") == "articleBody"
            else ""
        )
    has_class = bool(values.get("class", "").strip())
    return (
        re.sub(r"[-_]\d+" if has_class else r"\d+", "", names[0]) if names else ""
    ), kind
