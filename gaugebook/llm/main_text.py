"""Extract the main text of web pages with a two-pass, rule-based block classifier, following Pomikálek (2011).

The first pass classifies each block independently by its length, link density, stop-word density and
position in the markup. The second labels each undecided block from its nearest classified
neighbours. Pages are processed independently, so no shuffle is needed.
"""

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame

from gaugebook.llm.columns import map_texts, with_struct_fields
from gaugebook.llm.html_blocks import (
    ARTICLE,
    HEADING_TAGS,
    UNMARKED,
    Block,
    Element,
    split_blocks,
)
from gaugebook.llm.html_furniture import detect_unmarked_boilerplate

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about after all also an and are as at be been but by can for from had has have he her his i if in into is it
    its more no not of on one or our she so than that the their them there they this to was we were when which who
    will with would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat ich im ist mit
    nach nicht noch oder sich sie sind um und von war werden wie wird zu zum zur
    à au aux avec ce cette dans de du elle en est et il ils je la le les mais ne nous ou par pas plus pour que qui
    sa se ses son sont sur un une vous
    al como con del el entre esta este ha las lo los más o para pero por sin sobre su sus una y ya
    """.split())

GOOD = "good"
BAD = "bad"
LIKELY = "likely"
SHORT = "short"

_ROOT_TAGS = ("", "html", "body")
_PUNCTUATION = ".,;:!?\"'()«»“”¿¡"


@dataclass(frozen=True)
class BlockRules:
    """First-pass classification thresholds. Lengths are in characters and densities are fractions."""

    short_length: int = 70
    long_length: int = 150
    low_stop_density: float = 0.08
    high_stop_density: float = 0.18
    max_link_density: float = 0.4
    max_article_link_density: float = 0.7
    min_story_share: float = 0.4
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    rules: BlockRules = BlockRules(),
    separator: str = " ",
) -> DataFrame:
    """Add ``text``, the main content of each page, along with ``n_blocks`` and ``n_kept_blocks``.

    Menus, page headers and footers, sidebars, notices, adverts, forms, scripts and reader comments
    are removed. Character references are decoded, whitespace within a block is collapsed, and the
    retained blocks are joined in document order with ``separator``. A null, empty or boilerplate-only
    page produces an empty string. Malformed HTML never raises; an unterminated tag or comment is
    dropped along with everything after it.
    """

    def extract(raw: bytes) -> tuple[str, int, int]:
        blocks = split_blocks(raw.decode())
        labels = reclassify_by_neighbours(blocks, classify_blocks(blocks, rules))
        content_texts = [
            block.text for block, label in zip(blocks, labels) if label == GOOD
        ]
        return separator.join(content_texts), len(blocks), len(content_texts)

    return with_struct_fields(
        pages,
        map_texts(extract, "text string, n_blocks int, n_kept_blocks int", html_col),
    )


def classify_blocks(
    blocks: Sequence[Block], rules: BlockRules = BlockRules()
) -> list[str]:
    """First pass: label each block ``GOOD`` or ``BAD``, or leave it undecided as ``LIKELY`` or ``SHORT``.

    Blocks outside the article, which is located from the markup or inferred from the headline, are ``BAD``.
    So are notices and comments detected only by their wording or structure.
    To preserve short articles, if no block next to the headline (or, as a fallback, in the page) is
    ``GOOD``, the longest undecided one is promoted to ``GOOD``.
    """
    labels = [_classify(block, rules) for block in blocks]
    is_prose = [
        label != BAD and len(block.text) >= rules.short_length
        for block, label in zip(blocks, labels)
    ]
    boilerplate_mask = detect_unmarked_boilerplate(blocks, is_prose, rules.short_length)
    labels = [
        BAD if is_boilerplate else label
        for label, is_boilerplate in zip(labels, boilerplate_mask)
    ]
    candidates = [block for block, label in zip(blocks, labels) if label != BAD]
    headline = next((block for block in candidates if block.box.tag == "h1"), None)
    region, container = _locate_main_content(headline, candidates, rules)
    article_mask = [
        block.box.region == region and container.start <= block.place < container.end
        for block in blocks
    ]
    labels = [
        label if in_article else BAD for label, in_article in zip(labels, article_mask)
    ]
    article_indices = [index for index, label in enumerate(labels) if label != BAD]
    sibling_indices = [
        index
        for index in article_indices
        if headline and blocks[index].box.parent is headline.box.parent
    ]
    fallback_indices = (
        sibling_indices
        if len(sibling_indices) > 1 and headline.box.parent.tag not in _ROOT_TAGS
        else article_indices
    )
    if fallback_indices and all(labels[index] != GOOD for index in fallback_indices):
        labels[max(fallback_indices, key=lambda index: len(blocks[index].text))] = GOOD
    return labels


def reclassify_by_neighbours(
    blocks: Sequence[Block], labels: Sequence[str]
) -> list[str]:
    """Second pass: label each undecided block from the nearest classified blocks before and after it.

    If they disagree, a ``LIKELY`` block becomes ``GOOD``. So does a ``SHORT`` block that shares a container
    with the ``GOOD`` neighbour or is a heading above it. Boilerplate embedded in the article is skipped.
    """
    has_marked_content = any(
        label == GOOD and block.box.region != UNMARKED
        for block, label in zip(blocks, labels)
    )
    containers = {
        block.box.parent.box
        for block, label in zip(blocks, labels)
        if label == GOOD and block.box.parent
    }
    containers = {
        container for container in containers if container.tag not in _ROOT_TAGS
    }
    is_classified = [
        label == GOOD or (label == BAD and not has_marked_content) for label in labels
    ]
    prev_classified = _find_nearest_classified(is_classified, range(len(blocks)))
    next_classified = _find_nearest_classified(
        is_classified, reversed(range(len(blocks)))
    )

    def resolve_label(index: int) -> str:
        good_neighbours = [
            i
            for i in (prev_classified[index], next_classified[index])
            if i is not None and labels[i] == GOOD
        ]
        element = blocks[index].box
        if len(good_neighbours) != 1:
            return (
                GOOD
                if good_neighbours
                or (element.parent and element.parent.box in containers)
                else BAD
            )
        neighbour = blocks[good_neighbours[0]].box
        is_heading = element.tag in HEADING_TAGS and good_neighbours[0] > index
        container = element.parent.parent if element.tag == "li" else element.parent
        shares_container = neighbour in (element, container) or neighbour.parent in (
            element,
            container,
        )
        return (
            GOOD
            if has_marked_content
            or labels[index] == LIKELY
            or is_heading
            or shares_container
            else BAD
        )

    return [
        label if label in (GOOD, BAD) else resolve_label(index)
        for index, label in enumerate(labels)
    ]


def _classify(block: Block, rules: BlockRules) -> str:
    is_marked = block.box.region != UNMARKED
    max_link_density = (
        rules.max_article_link_density if is_marked else rules.max_link_density
    )
    if block.box.is_furniture:
        return BAD
    if block.link_density > max_link_density:
        return SHORT if is_marked and block.box.tag == "h1" else BAD
    if not is_marked and "©" in block.text and len(block.text) < rules.long_length:
        return BAD
    if len(block.text) < rules.short_length:
        return SHORT

    words = block.text.lower().split()
    stop_density = sum(
        word.strip(_PUNCTUATION) in rules.stop_words for word in words
    ) / len(words)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return GOOD
    # Code, tables and other languages lack stop words but can still be content, so defer to the second pass.
    return LIKELY if stop_density >= rules.low_stop_density else SHORT


def _locate_main_content(
    headline: Block | None, candidates: Sequence[Block], rules: BlockRules
) -> tuple[int, Element]:
    """Return the main content's region and enclosing element, allowing for teasers marked up as articles."""
    region = max((block.box.region for block in candidates), default=UNMARKED)
    if headline is None:
        return region, Element("")
    if region != ARTICLE:
        return region, _find_article_container(headline, candidates, rules)

    article_blocks = [block for block in candidates if block.box.region == ARTICLE]
    if headline.box.region != ARTICLE:
        sibling_paragraphs = [
            block
            for block in candidates
            if block.box.parent is headline.box.parent and block.box.tag == "p"
        ]
        if sum(len(block.text) for block in sibling_paragraphs) > sum(
            len(block.text) for block in article_blocks
        ):
            return headline.box.region, _find_article_container(
                headline, candidates, rules
            )
        return region, Element("")

    article = headline.box
    while article.parent.region == ARTICLE:
        article = article.parent
    outside_blocks = [
        block
        for block in article_blocks
        if not article.start <= block.place < article.end
    ]
    is_standalone = len(article_blocks) - len(outside_blocks) > 1 and all(
        block.box.tag != "h1" for block in outside_blocks
    )
    return region, article if is_standalone else Element("")


def _find_article_container(
    headline: Block, candidates: Sequence[Block], rules: BlockRules
) -> Element:
    """Return the headline's nearest ancestor that holds at least ``min_story_share`` of the candidate text."""
    positions = [block.place for block in candidates]
    prefix_sums = [0, *accumulate(len(block.text) for block in candidates)]
    last_by_selector = {
        (parent.tag, parent.classes): parent
        for block in candidates
        if (parent := block.box.parent)
    }
    container = headline.box.parent
    while container.parent:
        text_length = (
            prefix_sums[bisect_left(positions, container.end)]
            - prefix_sums[bisect_left(positions, container.start)]
        )
        # One of several elements with the same tag and classes is only a section of the article.
        is_repeated = (
            last_by_selector.get((container.tag, container.classes), container)
            is not container
        )
        is_section = is_repeated and (
            container.tag == "section" or bool(container.classes)
        )
        if (
            text_length - len(headline.text) >= rules.min_story_share * prefix_sums[-1]
            and not is_section
        ):
            break
        container = container.parent
    return container


def _find_nearest_classified(
    is_classified: Sequence[bool], indices: Iterable[int]
) -> dict[int, int | None]:
    nearest, last_classified = {}, None
    for index in indices:
        nearest[index] = last_classified
        if is_classified[index]:
            last_classified = index
    return nearest
