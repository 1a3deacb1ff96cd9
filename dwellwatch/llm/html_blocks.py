"""Segmentation of an HTML page into text blocks, annotated with features from the markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

from dwellwatch.llm.page_parts import (
    ARTICLE,
    COMMENT_NAMES,
    BOILERPLATE_TAGS,
    MAIN,
    UNMARKED,
    Block,
    Box,
    classify_by_markup,
)

# Standard HTML and MathML elements, grouped by how they affect text extraction.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr picture q ruby
    s samp small source span strike strong sub sup time tt u var wbr
    math menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mprescripts mroot mrow ms mspace msqrt
    mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    """annotation annotation-xml audio button canvas datalist iframe mphantom noscript object rp rt script select
    style svg template textarea title video""".split()
)
_BOILERPLATE_CANDIDATE_TAGS = BOILERPLATE_TAGS | {"form"}
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
# Open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Tokens commonly used in class, id and role attributes to identify page regions.
_BOILERPLATE_NAMES = COMMENT_NAMES | frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies copyright dialog footer gdpr header login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related search share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar""".split()
)
_LAYOUT_NAMES = frozenset(
    """area bar block bottom box column container inline inner left list main outer page panel right section site
    slot top widget wrap wrapper""".split()
)
_ARTICLE_NAMES = frozenset("article entry post story".split())
_MAIN_NAMES = frozenset("content main".split())

# Modifier classes such as `has-sidebar`, `tag-ads` or `comments-open` describe an element's state, not its role.
_MODIFIER_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*|\bcomments?[-_](?:open|closed|enabled|disabled)\b"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def _tokenize_attributes(*attributes: str | None) -> frozenset[str]:
    return frozenset(
        map(
            str.lower,
            _NAME_TOKEN_PATTERN.findall(
                _MODIFIER_PATTERN.sub("", " ".join(filter(None, attributes)))
            ),
        )
    )


class _Element(NamedTuple):
    """An open element and the state inherited by its text. `suspect` is the innermost boilerplate candidate."""

    tag: str = ""
    block: str = ""
    hidden: bool = False
    link: bool = False
    heading: int = 0
    suspect: Box | None = None
    region: int = UNMARKED
    in_main: bool = False

    def child(self, box: Box, attributes: dict[str, str | None]) -> "_Element":
        tag = box.tag
        style = attributes.get("style") or ""
        if (
            self.hidden
            or tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(style)
        ):
            return self._replace(
                tag=tag, block=self.block if tag in _INLINE_TAGS else tag, hidden=True
            )
        attributes = {} if tag in ("html", "body") else attributes
        type_tokens = _tokenize_attributes(
            tag, *map(attributes.get, ("class", "role", "itemprop"))
        )
        # Ignore heading ids, which usually just repeat the heading text.
        id_tokens = (
            _tokenize_attributes(attributes["id"])
            if "id" in attributes and tag not in _HEADING_LEVELS
            else frozenset()
        )
        tokens = type_tokens | id_tokens
        markers = tokens & _BOILERPLATE_NAMES | {tag} & _BOILERPLATE_CANDIDATE_TAGS
        if tag in _INLINE_TAGS:
            return self._replace(
                tag=tag,
                link=self.link or tag == "a" and "href" in attributes or bool(markers),
            )

        # The header of an article or main element holds its title and lead, so it is not boilerplate.
        if markers == {"header"} and (
            self.region & ARTICLE or tokens & _ARTICLE_NAMES or self.in_main
        ):
            markers = frozenset()
        if markers:
            is_topic = id_tokens - markers - _LAYOUT_NAMES and not markers & (
                type_tokens | COMMENT_NAMES
            )
            box.marks, box.topic, box.outer = (
                markers,
                id_tokens if is_topic else frozenset(),
                self.suspect,
            )
        is_main = "main" in (tag, attributes.get("role"))
        region = (
            ARTICLE
            if tokens & _ARTICLE_NAMES
            else MAIN if tokens & _MAIN_NAMES and not markers else UNMARKED
        )
        candidate = box if markers else None if is_main else self.suspect
        heading = _HEADING_LEVELS.get(tag, self.heading)
        return _Element(
            tag,
            tag,
            False,
            self.link,
            heading,
            candidate,
            region | self.region,
            is_main or self.in_main,
        )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._blocks = []
        self._within = []
        self._opened = []
        self._open = [_Element()]
        self._boxes = []
        self._n_open = Counter()
        self._parts = []
        self._linked = 0
        self._after_break = False

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            if self._after_break:
                self._end_block()
            self._parts.append(" ")
            self._after_break = True
        elif self._is_boundary(tag):
            self._end_block()
        if (
            tag not in _INLINE_TAGS
            and tag not in _NON_TEXT_TAGS
            and tag not in _VOID_TAGS
        ):
            for tags_to_close in ({"p"}, _IMPLIED_END_TAGS.get(tag, ())):
                if self._open[-1].block in tags_to_close:
                    self.handle_endtag(self._open[-1].block)
        if tag not in _VOID_TAGS:
            self._boxes.append(Box(tag, len(self._blocks)))
            self._opened.append(self._boxes[-1])
            self._open.append(self._open[-1].child(self._boxes[-1], dict(attrs)))
            self._n_open[tag] += 1

    def handle_endtag(self, tag):
        while self._n_open[tag] and self._close_element() != tag:
            pass

    def handle_data(self, data):
        if not self._open[-1].hidden:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._open[-1].link:
                self._linked += len("".join(data.split()))

    def blocks(self) -> list[Block]:
        """Finish parsing, close any open elements and return the classified blocks."""
        self.close()
        while self._boxes:
            self._close_element()
        self._end_block()
        return classify_by_markup(self._blocks, self._within, self._opened)

    def _close_element(self) -> str:
        if self._is_boundary(self._open[-1].tag):
            self._end_block()
        self._open.pop()
        box = self._boxes.pop()
        box.end = len(self._blocks)
        self._n_open[box.tag] -= 1
        return box.tag

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            element = self._open[-1]
            link_density = self._linked / sum(map(len, words))
            self._blocks.append(
                Block(
                    " ".join(words),
                    link_density,
                    element.heading,
                    False,
                    element.region,
                )
            )
            self._within.append(element.suspect)
        self._parts, self._linked, self._after_break = [], 0, False

    def _is_boundary(self, tag: str) -> bool:
        return not (
            tag in _INLINE_TAGS or tag in _NON_TEXT_TAGS or self._open[-1].hidden
        )


def split_blocks(html: bytes) -> list[tuple]:
    """Return the visible text blocks in document order, as `page_parts.BLOCK_TYPE` values.

    Block-level elements and double line breaks end a block. Missing and unmatched end tags are tolerated.
    """
    parser = _BlockParser()
    # Older parsers raise on an unknown marked section, which browsers treat as a comment.
    parser.feed(html.decode("utf-8-sig", errors="replace").replace("<![", "<! ["))
    return parser.blocks()
