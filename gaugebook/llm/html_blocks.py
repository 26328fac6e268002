"""Split an HTML page into text blocks and record each block's position in the document."""

import re
import sys
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

# Elements that begin and end a block.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose content is never rendered as body text.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)

# Elements, ARIA roles, and class or id keywords that mark the boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disclaimer disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)

# The open elements that each start tag implicitly closes, in addition to a paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Region types, ordered by how strongly the markup identifies them as the page's main content.
UNMARKED, MAIN, ARTICLE = range(3)

# HTML doesn't allow <main> inside these, so any that is still open at <main> is missing its end tag.
TAGS_CLOSED_BY_MAIN = ("aside", "footer", "nav")

# A layout wrapper contains at least this share of a page's non-link text, and this many characters of it.
MIN_WRAPPED_SHARE = 0.6
MIN_WRAPPED_LENGTH = 300

_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Truncate long references: eight digits already exceed the Unicode range, and int() rejects thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element.

    ``box`` is the element itself if it is block-level, otherwise its nearest block-level ancestor.
    It contains the blocks at positions ``start`` up to ``end``. ``is_furniture`` marks boilerplate,
    and ``is_suspect`` a boilerplate candidate.
    """

    tag: str
    classes: str = ""
    start: int = 0
    end: int = sys.maxsize
    parent: "Element | None" = None
    box: "Element | None" = None
    region: int = UNMARKED
    is_unseen: bool = False
    is_link: bool = False
    is_furniture: bool = False
    is_suspect: bool = False


@dataclass
class Block:
    """A run of text between block tags, with its whitespace collapsed."""

    place: int
    text: str
    link_density: float
    box: Element


def split_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in document order. Unclosed and unmatched tags are tolerated, as in browsers."""
    parser = _BlockParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff")))
    parser.close()
    if not parser.has_clear_content:
        _unflag_content_wrappers(parser.elements, parser.runs)
    for element in parser.elements:
        element.is_furniture |= element.is_suspect or element.parent.is_furniture
    blocks = (
        _build_block(position, run) for position, run in enumerate(parser.runs) if run
    )
    return [block for block in blocks if block.text]


def _unflag_content_wrappers(
    elements: list[Element], runs: list[list[tuple[str, Element]]]
) -> None:
    """Unflag boilerplate candidates (forms or keyword matches) that contain an h1 and most of the page's text."""
    h1_positions = [element.start for element in elements if element.tag == "h1"]
    cumulative_lengths = [
        0,
        *accumulate(
            sum(len(data.strip()) for data, owner in run if not owner.is_link)
            for run in runs
        ),
    ]
    min_length = max(MIN_WRAPPED_SHARE * cumulative_lengths[-1], MIN_WRAPPED_LENGTH)
    for element in elements:
        start = element.start
        end = min(element.end, len(runs))
        if (
            element.is_suspect
            and element.tag != "header"
            and cumulative_lengths[end] - cumulative_lengths[start] >= min_length
        ):
            element.is_suspect = bisect_left(h1_positions, start) == bisect_left(
                h1_positions, end
            )


def _build_block(position: int, run: list[tuple[str, Element]]) -> Block:
    container = run[0][1].box
    fragments = [
        (data, element)
        for data, element in run
        if container.is_furniture or not element.is_furniture
    ]
    text = " ".join("".join(data for data, _ in fragments).split())
    link_length = sum(
        len(" ".join(data.split())) for data, element in fragments if element.is_link
    )
    return Block(position, text, link_length / max(len(text), 1), container)


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.current = Element("")
        self.current.box = self.current
        self.elements: list[Element] = []
        self.runs: list[list[tuple[str, Element]]] = [[]]
        self.has_clear_content = False
        self._open_tags: Counter[str] = Counter()
        self._open_suspects: list[Element] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        for unclosed_tag in TAGS_CLOSED_BY_MAIN if tag == "main" else ():
            while self._open_tags[unclosed_tag]:
                self.handle_endtag(unclosed_tag)
        if tag in BLOCK_TAGS:
            self._end_block()
            while (
                self.current.box.tag == "p"
                or self.current.box.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self.handle_endtag(self.current.box.tag)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a" == self.current.tag:
            self.handle_endtag(tag)
        if tag not in VOID_TAGS:
            self._open(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        target_depth = self._open_tags[tag] - 1
        while 0 <= target_depth < self._open_tags[tag]:
            self._open_tags[self.current.tag] -= 1
            if self.current.is_suspect:
                self._open_suspects.pop()
            if self.current.tag in BLOCK_TAGS:
                self._end_block()
            self.current.end = len(self.runs) - (not self.runs[-1])
            self.current = self.current.parent

    def handle_data(self, data: str) -> None:
        if not self.current.is_unseen:
            self.runs[-1].append((data, self.current))

    def close(self) -> None:
        """Drop an unterminated tag or comment, as browsers do. Older parsers retry it in quadratic time."""
        if not _MARKUP_START.match(self.rawdata):
            super().close()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do; older parsers raise on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _end_block(self) -> None:
        if self.runs[-1]:
            self.runs.append([])

    def _open(self, tag: str, attrs: dict[str, str]) -> None:
        parent = self.current
        region = _classify_region(tag, attrs)
        element = Element(
            tag,
            attrs.get("class", ""),
            start=len(self.runs) - 1,
            parent=parent,
            region=max(region, parent.region),
            is_unseen=parent.is_unseen or tag in NON_CONTENT_TAGS or _is_hidden(attrs),
            is_link=parent.is_link or (tag == "a" and "href" in attrs),
            # By HTML convention, a nested article is a user comment.
            is_furniture=tag in BOILERPLATE_TAGS
            or attrs.get("role") in BOILERPLATE_ROLES
            or (tag == "article" and self._open_tags[tag] > 0),
            is_suspect=region != MAIN
            and _is_boilerplate_candidate(tag, attrs, parent.region),
        )
        element.box = element if tag in BLOCK_TAGS else parent.box
        if region == MAIN or (tag == "h1" and element.region == ARTICLE):
            # Any ancestor of the main content is a layout wrapper, regardless of its class or id.
            while self._open_suspects:
                self._open_suspects.pop().is_suspect = False
        if element.is_suspect:
            self._open_suspects.append(element)
        if (tag == "h1" or region != UNMARKED) and not self._open_suspects:
            self.has_clear_content = True
        self._open_tags[tag] += 1
        self.elements.append(element)
        self.current = element


def _classify_region(tag: str, attrs: dict[str, str]) -> int:
    if (
        tag == "article"
        or attrs.get("role") == "article"
        or attrs.get("itemprop") == "articleBody"
    ):
        return ARTICLE
    return MAIN if tag == "main" or attrs.get("role") == "main" else UNMARKED


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or (
        "style" in attrs and bool(_HIDDEN_STYLE.search(attrs["style"]))
    )


def _is_boilerplate_candidate(tag: str, attrs: dict[str, str], region: int) -> bool:
    """Return whether an element counts as boilerplate unless it turns out to contain the main content."""
    if tag == "form" or (tag == "header" and region != ARTICLE):
        return True
    if tag in ("html", "body") or not ("class" in attrs or "id" in attrs):
        return False
    # A heading's id is usually generated from its text, and says nothing about its role.
    class_and_id = (
        f"{attrs.get('class', '')} {'' if tag in HEADING_TAGS else attrs.get('id', '')}"
    )
    words = {
        word.lower()
        for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", class_and_id))
    }
    return not BOILERPLATE_KEYWORDS.isdisjoint(words) or (
        "header" in words and region == UNMARKED
    )
