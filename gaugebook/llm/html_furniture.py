"""Detect boilerplate that no tag or class name identifies, using text patterns and repeated structure."""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate

from gaugebook.llm.html_blocks import ARTICLE, HEADING_TAGS, UNMARKED, Block, Element

# Headings of the sections that follow an article, in English, German, French and Spanish.
_TRAILER_HEADING = re.compile(
    r"(?:\d+ )?(?:reader )?(?:comments?|kommentare?|commentaires?|comentarios?)(?: \(\d+\))?"
    r"|\d+ (?:responses?|replies)|leave a (?:comment|reply)|related (?:articles|posts|stories)"
    r"|you (?:may|might) also like|ähnliche artikel|articles similaires|artículos relacionados",
    re.IGNORECASE,
)

# Advert labels, and phrases from cookie, copyright and newsletter notices, in the same languages.
_ADVERT_LABEL = re.compile(
    r"advertisement|sponsored(?: content)?|anzeige|werbung|publicité|publicidad",
    re.IGNORECASE,
)
_NOTICE = re.compile(
    r"(?:we|site) uses? cookies|verwende[nt] cookies|utilis(?:e|ons) des cookies|(?:usa|utiliza)(?:mos)? cookies"
    r"|all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados"
    r"|(?:subscribe to|sign up for) our newsletter",
    re.IGNORECASE,
)

MAX_NOTICE_LENGTH = 400

# A comment container is one of these elements, within MAX_COMMENT_DEPTH block levels of its text.
COMMENT_TAGS = frozenset("article blockquote div li".split())
MAX_COMMENT_DEPTH = 3

_SECTION_HEADINGS = ("h1", "h2", "h3")


def detect_unmarked_boilerplate(
    blocks: Sequence[Block], is_prose: Sequence[bool], byline_length_limit: int
) -> list[bool]:
    """Return whether each block is a notice, an advert label, a user comment or part of a trailing section.

    ``is_prose`` marks the blocks that may be body text. Comments and trailing sections must follow such a block.
    """
    notice_flags = [_is_notice(block) for block in blocks]
    h1_index = next(
        (index for index, block in enumerate(blocks) if block.box.tag == "h1"), -1
    )
    first_prose_index = next(
        (index for index in range(h1_index + 1, len(blocks)) if is_prose[index]),
        len(blocks),
    )
    depth_deltas = [0] * (len(blocks) + 1)
    for span in (
        *_find_trailing_sections(blocks, first_prose_index),
        *_find_comment_threads(
            blocks, is_prose, first_prose_index, byline_length_limit
        ),
    ):
        depth_deltas[span.start] += 1
        depth_deltas[span.stop] -= 1
    return [
        is_notice or depth > 0
        for is_notice, depth in zip(notice_flags, accumulate(depth_deltas))
    ]


def _is_notice(block: Block) -> bool:
    if len(block.text) > MAX_NOTICE_LENGTH or block.box.tag == "h1":
        return False
    return bool(
        _ADVERT_LABEL.fullmatch(block.text)
        or (block.box.region == UNMARKED and _NOTICE.search(block.text))
    )


def _find_trailing_sections(
    blocks: Sequence[Block], first_prose_index: int
) -> Iterator[range]:
    """Yield the range from each trailing heading to its container's end or the next heading of equal or higher rank."""
    start, heading = 0, None
    for index in range(first_prose_index + 1, len(blocks)):
        block, tag = blocks[index], blocks[index].box.tag
        if heading and (
            block.place >= heading.parent.end
            or (tag in HEADING_TAGS and tag <= heading.tag)
        ):
            yield range(start, index)
            heading = None
        if (
            not heading
            and tag in HEADING_TAGS
            and _TRAILER_HEADING.fullmatch(block.text.rstrip(":"))
        ):
            start, heading = index, block.box
    if heading:
        yield range(start, len(blocks))


def _find_comment_threads(
    blocks: Sequence[Block],
    is_prose: Sequence[bool],
    first_prose_index: int,
    byline_length_limit: int,
) -> Iterator[range]:
    """Yield ranges of similarly structured siblings after the article's end that each contain a byline and text."""
    if first_prose_index == len(blocks):
        return
    article_root = blocks[first_prose_index].box.parent
    last_prose_index = max(
        index
        for index, block in enumerate(blocks)
        if is_prose[index] and block.box.parent is article_root
    )
    positions = [block.place for block in blocks]
    spans_by_structure = defaultdict(list)
    for container in {
        container
        for block in blocks[last_prose_index + 1 :]
        for container in _find_comment_containers(block)
    }:
        span = range(
            bisect_left(positions, container.start),
            bisect_left(positions, container.end),
        )
        is_article_list_item = (
            container.tag == "li" and container.parent.parent is article_root
        )
        if (
            len(span) < 2
            or span.start <= last_prose_index
            or is_article_list_item
            or blocks[span[0]].box.tag in _SECTION_HEADINGS
        ):
            continue
        bylines = [
            blocks[index].box
            for index in (span[0], span[-1])
            if _is_byline(blocks[index], byline_length_limit)
        ]
        if len(span) > len(bylines) > 0:
            spans_by_structure[
                container.parent, container.tag, bylines[0].tag, bylines[0].classes
            ].append(span)
    for spans in spans_by_structure.values():
        if len(spans) > 1:
            preceding_index = min(span.start for span in spans) - 1
            has_heading = blocks[preceding_index].box.tag in HEADING_TAGS
            yield range(
                preceding_index if has_heading else preceding_index + 1,
                max(span.stop for span in spans),
            )


def _find_comment_containers(block: Block) -> Iterator[Element]:
    """Yield the block's enclosing elements that could be comments, excluding those inside an article region."""
    element = block.box
    for _ in range(MAX_COMMENT_DEPTH):
        if element.parent is None:
            return
        if element.tag in COMMENT_TAGS and element.parent.region != ARTICLE:
            yield element
        element = element.parent.box


def _is_byline(block: Block, byline_length_limit: int) -> bool:
    return len(block.text) < byline_length_limit and not block.text.endswith(
        (".", "!", "?")
    )
