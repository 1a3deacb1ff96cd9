"""Classify page elements as boilerplate or content by checking markup hints against their text.

A class or id such as `sidebar` makes an element a boilerplate candidate. These hints can be wrong: sites wrap
the whole page in a form or name the wrapper after its sidebar, and a section may be called `related-work`. A
candidate is therefore kept if it contains the article or looks like one of its sections. Only the elements
that HTML defines as outside the main content are always boilerplate.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

BLOCK_TYPE = "STRUCT<text STRING, link_density DOUBLE, heading INT, furniture BOOLEAN, region INT>"

# A block's `region` is a bitmask of the markup signals that place it in the article. The weakest
# signal, TITLED, is an element that starts with the title and contains most of the page's text.
UNMARKED, TITLED, MAIN, ARTICLE = REGIONS = (0, 1, 2, 4)

# Elements that the HTML standard defines as separate from a page's main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
# Class and id keywords for user comments, whose text is indistinguishable from article text.
COMMENT_NAMES = frozenset("comment comments disqus replies reply".split())

# Common comment section headings in English, German, French and Spanish. The second pattern can also match
# a regular section heading, so it only applies directly before an `article` element.
_COMMENTS_HEADING = re.compile(
    r"(\d+ |reader |user )?(comments|kommentare|commentaires|comentarios)( ?\(\d+\))?:?"
    r"|\d+ (comment|responses?|replies)|leave a (comment|reply)",
    re.IGNORECASE,
)
_DISCUSSION_HEADING = re.compile(
    r"(join the )?(discussion|diskussion|discusión|conversation|feedback|reactions|responses)( ?\(\d+\))?:?",
    re.IGNORECASE,
)
_PARAGRAPH_CHARS = 150


class Block(NamedTuple):
    text: str
    link_density: float
    heading: int
    furniture: bool
    region: int

    @property
    def plain_chars(self) -> float:
        return len(self.text) * (1 - self.link_density)


@dataclass(eq=False)
class Box:
    """An HTML element's range of blocks, from `first` (inclusive) to `end` (exclusive).

    A boilerplate candidate has `marks`, the keywords that flagged it, and may be nested in an `outer` candidate.
    If all the keywords come from an id that also contains other words, `topic` holds the words of that id.
    """

    tag: str
    first: int
    end: int = -1
    marks: frozenset[str] = frozenset()
    topic: frozenset[str] = frozenset()
    outer: "Box | None" = None


def classify_by_markup(
    blocks: Sequence[Block], enclosing_boxes: Sequence[Box | None], boxes: Sequence[Box]
) -> list[Block]:
    """Return the blocks with their boilerplate flag (`furniture`) and `TITLED` region bit set.

    `enclosing_boxes` holds each block's innermost boilerplate candidate, and `boxes` holds all boxes in
    document order. On a page without an `h1`, the highest-level heading is the title if it is the only one
    at that level.
    """
    stats = _PageStats(blocks)
    is_boilerplate = {None: False}
    article_container = _find_article_container(blocks, enclosing_boxes)
    for box in (box for box in boxes if box.marks):
        if box.tag in BOILERPLATE_TAGS:
            is_boilerplate[box] = True
        elif box is article_container or stats.holds_most(box) and stats.has_title(box):
            is_boilerplate[box] = False
        else:
            is_boilerplate[box] = is_boilerplate[box.outer] or not stats.is_chapter(box)
    blocks = [
        block._replace(furniture=is_boilerplate[box])
        for block, box in zip(blocks, enclosing_boxes)
    ]

    headings = sorted(
        (block.heading, i)
        for i, block in enumerate(blocks)
        if block.heading and not block.furniture
    )
    if (
        len(top_headings := [i for level, i in headings if level == headings[0][0]])
        == 1
    ):
        blocks[top_headings[0]] = blocks[top_headings[0]]._replace(heading=1)
    spans = (
        range(box.first, box.end) for box in reversed(boxes) if stats.holds_most(box)
    )
    titled_span = next(
        (
            span
            for span in spans
            if 1 < len(span) < len(blocks) and blocks[span[0]].heading == 1
        ),
        (),
    )
    comments_start = _find_comments_start(
        blocks, {box.first for box in boxes if box.tag == "article"}
    )
    return [
        block._replace(
            furniture=block.furniture or i >= comments_start,
            region=block.region | TITLED * (i in titled_span),
        )
        for i, block in enumerate(blocks)
    ]


class _PageStats:
    """Prefix sums of block metrics, used to evaluate a box without iterating over its blocks."""

    def __init__(self, blocks: Sequence[Block]):
        metrics = {
            "chars": (len(block.text) for block in blocks),
            "plain_chars": (block.plain_chars for block in blocks),
            "titles": (block.heading == 1 for block in blocks),
            "paragraphs": (block.plain_chars >= _PARAGRAPH_CHARS for block in blocks),
        }
        self._blocks = blocks
        self._totals = {
            name: list(accumulate(values, initial=0))
            for name, values in metrics.items()
        }

    def holds_most(self, box: Box) -> bool:
        return 2 * self._within(box, "plain_chars") > self._totals["plain_chars"][-1]

    def has_title(self, box: Box) -> bool:
        return self._within(box, "titles") > 0

    def is_chapter(self, box: Box) -> bool:
        """Return whether the box has few links and either a heading matching its id or a paragraph in the article."""
        if not box.topic or 3 * self._within(box, "plain_chars") <= 2 * self._within(
            box, "chars"
        ):
            return False
        first_block = self._blocks[box.first]
        heading_matches_id = first_block.heading and box.topic <= set(
            re.findall("[a-z]+", first_block.text.lower())
        )
        return bool(
            heading_matches_id or first_block.region and self._within(box, "paragraphs")
        )

    def _within(self, box: Box, metric: str) -> float:
        return self._totals[metric][box.end] - self._totals[metric][box.first]


def _find_article_container(
    blocks: Sequence[Block], enclosing_boxes: Sequence[Box | None]
) -> Box | None:
    """Return the boilerplate candidate that contains the article, if any.

    Its own blocks must have more text and stronger article signals than all unflagged blocks combined.
    """
    blocks_by_box = defaultdict(list)
    for block, box in zip(blocks, enclosing_boxes):
        blocks_by_box[box].append(block)

    def get_signals(box: Box | None) -> tuple[bool, bool]:
        return any(block.region & ARTICLE for block in blocks_by_box[box]), any(
            block.heading for block in blocks_by_box[box][:-1]
        )

    def count_plain_chars(box: Box | None) -> float:
        return sum(block.plain_chars for block in blocks_by_box[box])

    baseline_signals = get_signals(None)
    baseline_chars = count_plain_chars(None)
    candidates = (
        box
        for box in blocks_by_box
        if box and box.tag not in BOILERPLATE_TAGS and not box.marks & COMMENT_NAMES
    )
    matches = (
        box
        for box in candidates
        if get_signals(box)[1]
        and get_signals(box) > baseline_signals
        and count_plain_chars(box) > baseline_chars
    )
    return max(
        matches,
        key=lambda box: (get_signals(box), count_plain_chars(box)),
        default=None,
    )


def _find_comments_start(blocks: Sequence[Block], article_starts: set[int]) -> int:
    """Return the start index of a comment section identified only by its heading, or `len(blocks)` if none.

    The heading must follow another heading and a paragraph, start the page's last section, and contain no link.
    This excludes mid-article sections titled "Comments" and linked comment counters under the title.
    """

    def is_comments_heading(index: int, text: str) -> bool:
        is_discussion = index + 1 in article_starts and _DISCUSSION_HEADING.fullmatch(
            text
        )
        return bool(is_discussion or _COMMENTS_HEADING.fullmatch(text))

    start = len(blocks)
    level = 0
    has_title = False
    has_paragraph = False
    for i, block in enumerate(blocks):
        if block.furniture:
            continue
        if not block.heading:
            has_paragraph |= has_title and len(block.text) >= _PARAGRAPH_CHARS
        elif (
            block.heading > 1
            and has_paragraph
            and not block.link_density
            and is_comments_heading(i, block.text)
        ):
            start = min(start, i)
            level = level or block.heading
        elif block.heading <= level:
            start, level = len(blocks), 0
        has_title |= block.heading > 0
    return start
