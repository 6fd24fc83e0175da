"""Tokenize a web page into a flat sequence of tags and text runs."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Token features: one per word context, and one shared by all tags inside boilerplate.
PLAIN_WORD = "word"
LINK_WORD = "link word"
BOILERPLATE_WORD = "furniture word"
BOILERPLATE_TAG = "furniture tag"

# Feature for a div that contains other blocks and so acts as a container, not a paragraph.
WRAPPER_TAG = "wrapper tag"

CONTENT_TAGS = frozenset(["article", "main"])
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())

# Keywords in a class, id or role that indicate boilerplate, and qualifiers that cancel the match.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs"
    " comment comments complementary consent contentinfo cookie cookies dialog disclaimer foot"
    " footer header masthead menu modal nav navbar navigation newsletter notice pager pagination"
    " popup promo related replies reply search share sharing side sidebar social sponsor sponsored"
    " subscribe toolbar topbar widget".split()
)
_NAME_QUALIFIERS = frozenset("and category has no tag with without".split())
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_MARKUP_START = re.compile("<[A-Za-z/!?]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Token(NamedTuple):
    """A tag or a run of ``count`` words. ``text`` is its output, or None at a block boundary."""

    feature: str
    count: int
    text: str | None


class _Element(NamedTuple):
    """An open element. ``words`` is its word feature and ``block`` its nearest block-level tag."""

    tag: str
    words: str | None
    is_in_article: bool
    block: str
    block_token: int


class PageTokenizer(HTMLParser):
    """Parses HTML into ``tokens``, skipping scripts, styles, comments and other hidden content.

    With ``ignore_semantics``, content and boilerplate tags are treated as plain divs, and class,
    id and role attributes are ignored.
    """

    def __init__(self, ignore_semantics: bool = False):
        super().__init__()
        self.tokens: list[Token] = []
        self._blind = ignore_semantics
        self._open = [_Element("", PLAIN_WORD, False, "", 0)]
        self._depths = Counter()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        tag = self._as_seen(tag)
        if _is_implicitly_closed(self._open[-1].block, tag):
            self._close(self._open[-1].block)
        parent = self._open[-1]
        word_feature = self._words_within(parent, tag, dict(attrs))
        element = _Element(
            tag, word_feature, parent.is_in_article or tag == "article", *parent[3:]
        )
        if tag not in INLINE_TAGS:
            element = element._replace(block=tag, block_token=len(self.tokens))
            if (
                word_feature
                and parent.block == "div"
                and parent.words != BOILERPLATE_WORD
            ):
                self.tokens[parent.block_token] = Token(WRAPPER_TAG, 1, None)
        self._add_tag(element)
        if tag not in _VOID_TAGS:
            self._open.append(element)
            self._depths[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._depths[tag := self._as_seen(tag)]:
            element = self._close(tag)
            if element.words and tag == "div":
                self.tokens.append(self.tokens[element.block_token])
            else:
                self._add_tag(element)
        elif tag == "p":
            self._add_tag(self._open[-1]._replace(tag=tag))

    def handle_data(self, data: str) -> None:
        if feature := self._open[-1].words:
            text = "" if feature == BOILERPLATE_WORD else data
            self.tokens.append(Token(feature, len(data.split()), text))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do, where the base class would fail."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing, discarding a truncated tag or comment instead of emitting it as text."""
        if _MARKUP_START.match(self.rawdata):
            self.rawdata = ""
        super().close()

    def _close(self, tag: str) -> _Element:
        """Close the innermost element with ``tag`` and all of its open descendants."""
        while True:
            element = self._open.pop()
            self._depths[element.tag] -= 1
            if element.tag == tag:
                return element

    def _add_tag(self, element: _Element) -> None:
        if element.words:
            tag = element.tag
            feature = (
                BOILERPLATE_TAG if element.words == BOILERPLATE_WORD else f"<{tag}>"
            )
            text = " " if tag == "br" else "" if tag in INLINE_TAGS else None
            self.tokens.append(Token(feature, 1, text))

    def _as_seen(self, tag: str) -> str:
        return "div" if self._blind and tag in _BOILERPLATE_TAGS | CONTENT_TAGS else tag

    def _words_within(self, parent: _Element, tag: str, attributes: dict) -> str | None:
        if (
            not parent.words
            or tag in _HIDDEN_TAGS
            or attributes
            and _is_hidden(attributes)
        ):
            return None
        semantic_attrs = {} if self._blind else attributes
        if tag in ("html", "body", "main") or semantic_attrs.get("role") == "main":
            return PLAIN_WORD
        if parent.words == BOILERPLATE_WORD or _is_boilerplate(
            tag, semantic_attrs, parent.is_in_article
        ):
            return BOILERPLATE_WORD
        return LINK_WORD if tag == "a" else parent.words


def _is_implicitly_closed(open_tag: str, next_tag: str) -> bool:
    if open_tag == "p":
        return next_tag not in INLINE_TAGS and next_tag not in _HIDDEN_TAGS
    return open_tag == next_tag and open_tag in _IMPLICITLY_CLOSED_TAGS


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


def _is_boilerplate(tag: str, attributes: dict, is_in_article: bool) -> bool:
    indicators = {tag} & _BOILERPLATE_TAGS
    for attribute in ("class", "id", "role") if attributes else ():
        for name in (attributes.get(attribute) or "").split():
            parts = {part.lower() for part in _NAME_PART.findall(name)}
            if _NAME_QUALIFIERS.isdisjoint(parts):
                indicators |= parts & _BOILERPLATE_NAMES
    # A header inside an article contains the headline, so it is not boilerplate.
    return bool(indicators - {"header"} if is_in_article else indicators)
