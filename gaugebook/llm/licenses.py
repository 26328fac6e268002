"""Detect licence notices and SPDX tags in a single Aho-Corasick pass and evaluate the resulting expression.

The scan is a projection, so it needs no shuffle and can share a stage with other projections.
"""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from gaugebook.llm.columns import map_texts, with_struct_fields
from gaugebook.llm.license_expressions import evaluate, leading_expression, to_postfix

# Notice phrases by licence family, normalised to lower-case words.
NOTICES = {
    "agpl": (
        "affero general public license",
        "affero general public licence",
        "gnu agpl",
        "agplv3",
        "agpl 3 0",
    ),
    "all-rights-reserved": (
        "all rights reserved",
        "alle rechte vorbehalten",
        "todos los derechos reservados",
        "tous droits réservés",
    ),
    "apache": (
        "apache license",
        "apache licence",
        "apache software license",
        "apache org licenses",
        "apache 2 0 license",
        "license apache 2 0",
        "under apache 2 0",
    ),
    "bsd": (
        "bsd license",
        "bsd 2 clause",
        "bsd 3 clause",
        "redistribution and use in source and binary forms",
    ),
    "cc-by": (
        "cc by",
        "creative commons attribution",
        "creativecommons org licenses by",
    ),
    "cc-by-nc": (
        "cc by nc",
        "creative commons attribution noncommercial",
        "creative commons attribution non commercial",
        "creativecommons org licenses by nc",
    ),
    "cc-by-nd": (
        "cc by nd",
        "creative commons attribution noderivatives",
        "creative commons attribution noderivs",
        "creative commons attribution no derivatives",
        "creative commons attribution no derivative works",
        "creativecommons org licenses by nd",
    ),
    "cc-by-sa": (
        "cc by sa",
        "creative commons attribution sharealike",
        "creative commons attribution share alike",
        "creativecommons org licenses by sa",
    ),
    "cc0": ("cc0", "creativecommons org publicdomain zero"),
    "epl": ("eclipse public license", "epl 1 0", "epl 2 0"),
    "gfdl": ("gnu free documentation license",),
    "gpl": (
        "general public license",
        "general public licence",
        "gnu gpl",
        "gplv2",
        "gplv3",
        "gpl 2 0",
        "gpl 3 0",
    ),
    "isc": ("isc license",),
    "lgpl": (
        "lesser general public license",
        "lesser general public licence",
        "library general public license",
        "gnu lgpl",
        "lgplv3",
        "lgpl 2 1",
        "lgpl 3 0",
    ),
    "mit": (
        "mit license",
        "mit licence",
        "permission is hereby granted free of charge",
    ),
    "mpl": ("mozilla public license", "mpl 2 0"),
    "unlicense": ("free and unencumbered software released into the public domain",),
}
SPDX_TAG = "spdx license identifier"

# Confidence that each type of match is a real licence statement.
TAG_CONFIDENCE = 0.99
NOTICE_CONFIDENCE = 0.8
BROKEN_TAG_CONFIDENCE = 0.5

# Two notices are alternatives if the gap between them has at most this many words and contains "or".
MAX_CHOICE_GAP_WORDS = 10

_FIELDS = (
    "n_words bigint, notices array<struct<word: bigint, phrase: string, label: string>>, labels array<string>, "
    "expression string, terms string, score double"
)
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_LOWERCASE_WORD_TABLE = bytes(
    byte if _WORD.match(bytes([byte])) else 32 for byte in range(256)
).lower()
_TAG_VALUE = re.compile(rb"[ \t:=\"']*([0-9A-Za-z.+:() \t-]*)")
_CHOICE = re.compile(r" or (?!(?:at your option )?(?:any )?(?:later|newer) )")


class _PhraseMatch(NamedTuple):
    word: int
    phrase: str
    label: str | None

    @property
    def end(self) -> int:
        return self.word + self.phrase.count(" ") + 1


def scan_licenses(
    docs: DataFrame,
    text_col: str = "text",
    notices: Mapping[str, Sequence[str]] = NOTICES,
) -> DataFrame:
    """Add columns describing the licences detected in each document.

    Text is tokenised into runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
    Phrases match consecutive words, ignoring any punctuation or line breaks between them.

    Adds:
        n_words: The number of words.
        notices: Every phrase match, with its zero-based ``word`` offset, ``phrase`` and ``label``.
        expression: All tags and notices combined into one expression. A notice nested in a tag or a
            longer notice, such as the GPL's name inside the LGPL's, is ignored. Trailing prose on a
            tag's line is allowed; a malformed tag is reported as ``unreadable``.
        labels: The sorted licence families referenced by the expression.
        terms: The expression's category, one of ``license_expressions.LICENSE_CATEGORIES``.
        score: The confidence, from 0 to 1, that the text states a licence.

    A null or empty text, or one with no licence statement, gets empty lists, a null ``expression`` and
    ``terms``, and a score of 0.
    """
    automaton = ahocorasick.Automaton()
    for label, phrases in {**notices, None: [SPDX_TAG]}.items():
        for phrase in phrases:
            automaton.add_word(_join_words(phrase.encode().split()), (phrase, label))
    automaton.make_automaton()
    return with_struct_fields(
        docs, map_texts(lambda raw: _scan(raw, automaton), _FIELDS, text_col)
    )


def _join_words(words: Sequence[bytes]) -> str:
    """Join and pad words with single spaces, decoding as Latin-1 to get one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def _scan(raw: bytes, automaton: ahocorasick.Automaton) -> tuple:
    words = raw.translate(_LOWERCASE_WORD_TABLE).split()
    matches = sorted(
        _find_phrases(_join_words(words), automaton),
        key=lambda match: (match.word, -match.end),
    )
    if not matches:
        return len(words), [], [], None, None, 0.0

    notices = [match for match in matches if match.label]
    tag_confidences, tag_word_indices = _parse_spdx_tags(
        raw, [match for match in matches if not match.label]
    )
    notice_groups = _group_alternative_notices(
        [match for match in notices if match.end - 1 not in tag_word_indices], words
    )
    confidences = {
        " OR ".join(sorted(group)): NOTICE_CONFIDENCE for group in notice_groups
    } | tag_confidences
    expression = " AND ".join(
        f"({clause})" if " " in clause and len(confidences) > 1 else clause
        for clause in confidences
    )
    category, families = evaluate(to_postfix(expression))
    labels = sorted((families - {"other"}).union(*notice_groups))
    return (
        len(words),
        notices,
        labels,
        expression,
        category,
        1 - math.prod(1 - confidence for confidence in confidences.values()),
    )


def _find_phrases(
    normalized_text: str, automaton: ahocorasick.Automaton
) -> Iterator[_PhraseMatch]:
    word_count, prev_offset = 0, 0
    for end_offset, (phrase, label) in automaton.iter(normalized_text):
        word_count += normalized_text.count(" ", prev_offset, end_offset)
        prev_offset = end_offset
        yield _PhraseMatch(word_count - phrase.count(" ") - 1, phrase, label)


def _group_alternative_notices(
    notices: Sequence[_PhraseMatch], words: Sequence[bytes]
) -> list[set[str]]:
    """Group consecutive notices offered as alternatives and return each group's labels."""
    groups, prev_end = [], 0
    for match in notices:
        if match.end <= prev_end:
            continue
        if (
            not groups
            or match.word - prev_end > MAX_CHOICE_GAP_WORDS
            or not _CHOICE.search(_join_words(words[prev_end : match.word]))
        ):
            groups.append(set())
        groups[-1].add(match.label)
        prev_end = match.end
    return groups


def _parse_spdx_tags(
    raw: bytes, tags: Sequence[_PhraseMatch]
) -> tuple[dict[str, float], set[int]]:
    """Return the confidence of each tag expression and the word indices covered by valid expressions."""
    confidences, word_indices = {}, set()
    for tag, expression in zip(
        tags, map(leading_expression, _extract_tag_values(raw, tags))
    ):
        try:
            to_postfix(expression)
        except ValueError:
            confidences["unreadable"] = BROKEN_TAG_CONFIDENCE
        else:
            confidences[expression] = TAG_CONFIDENCE
            word_indices.update(
                range(tag.end, tag.end + len(_WORD.findall(expression.encode())))
            )
    return confidences, word_indices


def _extract_tag_values(raw: bytes, tags: Sequence[_PhraseMatch]) -> Iterator[str]:
    """Yield each tag's value up to the next tag or end of line, stripping comment and sentence terminators."""
    word_matches = _WORD.finditer(raw)
    n_consumed = 0
    boundaries = []
    for tag in tags:
        first_word, *_, last_word = islice(
            word_matches, tag.word - n_consumed, tag.end - n_consumed
        )
        boundaries += [first_word.start(), last_word.end()]
        n_consumed = tag.end
    for start, end in zip(boundaries[1::2], [*boundaries[2::2], len(raw)]):
        yield " ".join(_TAG_VALUE.match(raw, start, end)[1].decode().split()).rstrip(
            ".- "
        )
