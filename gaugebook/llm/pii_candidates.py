"""Generate candidate PII spans and extract the features used to classify them.

Rule-based spans match a strict, validated format. Candidates come from high-recall patterns that
overlap and produce many false positives. Every search runs in linear time on any input.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

RULE_BASED_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = tuple(
    "email_spelled email_accented ipv6 card_embedded phone_local ssn iban secret birth_date street".split()
)
KINDS = RULE_BASED_KINDS + LEARNED_KINDS

# Context words before a span that suggest a particular kind. The last two groups suggest non-PII.
CUE_WORDS = (
    "mail email contact write reach kontakt courriel correo",
    "ip host client login address peer",
    "card visa mastercard amex credit paid karte carte tarjeta",
    "call phone tel fax mobile cell dial telefon téléphone teléfono handy",
    "ssn social security taxpayer",
    "iban account bank transfer konto compte cuenta",
    "password passphrase passwd pwd secret token key apikey bearer auth passwort contraseña",
    "born birth birthday birthdate dob geboren geburtsdatum né née naissance nacido nacida nacimiento",
    "lives live ship deliver home wohnt anschrift adresse habite vive dirección",
    "order invoice ref reference isbn serial part item ticket tracking id no total price timestamp chapter page",
    "commit sha md checksum hash digest revision version build uuid etag",
)
CONTEXT_CHARS = 40

# Kinds that may overlap rule-based spans, mapped to the minimum number of non-overlapping characters.
OWN_CHARS = {"secret": 6, "iban": 2, "email_accented": 1}

# One-to-one ASCII replacements for typographic spaces, dashes and full-width characters, used for candidates.
_ASCII_REPLACEMENTS = (
    dict.fromkeys("\xa0\u2007\u2009\u202f\u3000", " ")
    | dict.fromkeys("\u2010\u2011\u2012\u2013\u2212", "-")
    | {chr(code + 0xFEE0): chr(code) for code in range(ord("!"), ord("~") + 1)}
)
_TYPOGRAPHIC = re.compile(f"[{''.join(_ASCII_REPLACEMENTS)}]")

_AT = r"(?: ?[\[({]at[\])}] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
_MAILBOX = rf"[\w.%+-]{{1,64}}+(?:{_DOT}[\w%+-]{{1,64}}+){{0,3}}"
_LATIN_LABEL = r"[A-Za-z0-9À-ɏ-]++"

# Street types by position: after the name, appended to it as a suffix, or before it.
_TRAILING_STREET_TYPES = (
    "street|st|avenue|ave|road|rd|lane|drive|boulevard|blvd|terrace"
)
_STREET_SUFFIXES = r"straße|strasse|str\.|weg|gasse|allee|platz"
_LEADING_STREET_TYPES = "rue|avenue|boulevard|calle|avenida|paseo"
_NAME = r"[A-ZÀ-Þ][A-Za-zÀ-ÿ'-]{1,30}"
_PREFIXED_STREET = (
    rf"(?i:(?:{_LEADING_STREET_TYPES})(?: d[eu][sl]?)?(?: l[ae]s?)?)(?: {_NAME}){{1,2}}"
)
_MONTH = r"(?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)[A-Za-z]{0,6}"
_YEAR = r"(?:19|20)\d\d"
_FULL_DATE = rf"{_YEAR}-\d\d-\d\d|(?:\d\d?[./-]\d\d?[./-]|\d\d?\.? {_MONTH} |{_MONTH} \d\d?, ){_YEAR}"

# High-recall patterns by kind. The first capture group is the span.
_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern, re.ASCII))
    for kind, pattern in (
        (
            "email_spelled",
            rf"(?i)(?<![\w.%+-])({_MAILBOX}{_AT}[a-z0-9-]{{1,63}}+(?:{_DOT}[a-z0-9-]{{2,63}}+)+)",
        ),
        (
            "email_accented",
            rf"(?<![\w.%+À-ɏ-])([\w.%+À-ɏ-]{{1,64}}+@{_LATIN_LABEL}(?:\.{_LATIN_LABEL})++)",
        ),
        ("ipv6", r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])"),
        (
            "card_embedded",
            r"(?<!\d)(?=(\d{13,19}|\d{4}([ ./-])\d{4,6}\2\d{4,5}(?:\2\d{4})?)(?!\d))",
        ),
        (
            "phone_local",
            r"(?<![\d(])(?=((?:\(\d{2,5}\) ?)?\d{1,12}+(?:[ ./-]\d{2,8}+){0,4}+))",
        ),
        (
            "phone_local",
            r"(?<![\d(])((?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\d)",
        ),
        ("ssn", r"(?<!\d)(\d{3}([ -]?)\d\d\2\d{4})(?!\d)"),
        ("iban", r"\b([A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"),
        ("secret", r"[=:] ?[\"']?([^\s\"'=:,;]{6,}+={0,2})"),
        ("secret", r"(?<![\w+/-])([\w+/-]{16,}+={0,2})"),
        ("secret", r"(?<![\w-])([\w-]{16,}+(?:\.[\w-]{16,}+){2})"),
        (
            "secret",
            r"(?i)\bpass(?:word|wort|phrase) (?:ist? |was )?([^\s\"'=:,;]{6,}+)",
        ),
        ("secret", r"://[^\s:/@]{0,64}+:([^\s/@]{3,128}+)@"),
        ("birth_date", rf"\b({_FULL_DATE})\b"),
        (
            "street",
            rf"\b(\d{{1,5}}(?: {_NAME}){{1,3}} (?i:{_TRAILING_STREET_TYPES})|\d{{1,4}},? {_PREFIXED_STREET})(?!\w)",
        ),
        (
            "street",
            rf"(?<![\wÀ-ÿ])((?:{_NAME}(?i:{_STREET_SUFFIXES})|{_PREFIXED_STREET},?) \d{{1,4}}[a-z]?)\b",
        ),
    )
]

# Minimum and maximum digit counts for numeric kinds.
_DIGIT_RANGES = {"card_embedded": (13, 19), "phone_local": (7, 15)}

# Prefilter: every rule-based and candidate pattern requires a trigger character, a trigger word or a long token.
# Lines with none of these are skipped, so any new pattern must be covered here too.
_TRIGGER_CHARS = re.compile(r"[0-9@=:\[({]")
_TRIGGER_WORDS = (b" at ", b"password", b"passwort", b"passphrase")
_TOKEN_CHAR_TABLE = bytes(
    chr(code) in string.ascii_letters + string.digits + "_+/-" for code in range(256)
)
_LONG_TOKEN = b"\1" * 16

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_LETTERS = re.compile(r"[^\W\d_]+")
_KEY_PREFIX = re.compile(r"A[KS]IA[A-Z0-9]{16}|gh[pousr]_|sk[-_]|xox[abp]-|AIza|eyJ")
_DATE = re.compile(
    r"(?:19|20)\d\d[./-]\d\d[./-]\d\d|\d\d?[./-]\d\d?[./-](?:19|20)\d\d|(?:19|20)\d\d-(?:19|20)\d\d"
)
_CUES = [frozenset(words.split()) for words in CUE_WORDS]


class Span(NamedTuple):
    """A text span given as code point offsets; the end is exclusive."""

    kind: str
    start: int
    end: int


def propose_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Return a text's rule-based spans and the candidates that don't overlap them.

    Secrets and IBANs may overlap a rule-based span, since they can contain digits that look like a card
    number. So may accented email addresses, whose ASCII suffix can match as an address by itself.
    """
    rule_based_spans, candidates, offset = [], [], 0
    for line in text.split("\n"):
        if _may_contain_pii(normalized_line := _normalize_typography(line)):
            covered_mask = bytearray(len(line))
            for kind, start, end in _find_rule_based_spans(line):
                rule_based_spans.append(Span(kind, offset + start, offset + end))
                covered_mask[start:end] = b"\1" * (end - start)
            for kind, start, end in dict.fromkeys(
                _find_candidate_spans(normalized_line)
            ):
                if covered_mask.count(0, start, end) >= OWN_CHARS.get(
                    kind, end - start
                ):
                    candidates.append(Span(kind, offset + start, offset + end))
        offset += len(line) + 1
    return rule_based_spans, candidates


def span_features(text: str, span: Span) -> list[float]:
    """Build a candidate's feature vector from its kind, format and context."""
    value = _normalize_typography(text[span.start : span.end])
    before = _normalize_typography(
        text[max(0, span.start - CONTEXT_CHARS) : span.start]
    ).rpartition("\n")[2]
    after = _normalize_typography(text[span.end : span.end + CONTEXT_CHARS]).partition(
        "\n"
    )[0]
    return [
        *(span.kind == kind for kind in LEARNED_KINDS),
        *_format_features(value),
        *_context_features(before, after),
    ]


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    rev_digits = [int(digit) for digit in reversed(digits)]
    return (
        sum(rev_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in rev_digits[1::2])
    ) % 10 == 0


def iban_remainder(account: str) -> int:
    """Return the ISO 7064 mod-97 remainder of an alphanumeric account number, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97


def _normalize_typography(text: str) -> str:
    """Replace typographic characters with their ASCII equivalents, preserving offsets."""
    return (
        text
        if text.isascii()
        else _TYPOGRAPHIC.sub(lambda match: _ASCII_REPLACEMENTS[match[0]], text)
    )


def _may_contain_pii(normalized_line: str) -> bool:
    """Prefilter a normalised line, returning False only if no pattern can match it."""
    if _TRIGGER_CHARS.search(normalized_line):
        return True
    lowered = normalized_line.encode("ascii", "replace").lower()
    return any(
        word in lowered for word in _TRIGGER_WORDS
    ) or _LONG_TOKEN in lowered.translate(_TOKEN_CHAR_TABLE)


def _find_rule_based_spans(line: str) -> Iterator[Span]:
    # Anchoring on "@" gives the same matches as a left-to-right scan, without rescanning long words.
    min_start = 0
    for domain in _DOMAIN.finditer(line):
        start = min_start + len(line[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()
    for match in _IP.finditer(line):
        if all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in match[0].split(".")
        ):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(line):
        if 12 <= len(digits := _NOT_DIGIT.sub("", match[0])) <= 19 and passes_luhn(
            digits
        ):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(line):
        if 9 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
            yield Span("phone", *match.span())


def _find_candidate_spans(line: str) -> Iterator[Span]:
    for kind, pattern in _CANDIDATE_PATTERNS:
        min_digits, max_digits = _DIGIT_RANGES.get(kind, (0, math.inf))
        for match in pattern.finditer(line):
            if min_digits <= len(_NOT_DIGIT.sub("", match[1])) <= max_digits:
                yield Span(kind, *match.span(1))


def _format_features(value: str) -> list[float]:
    length, char_counts = len(value), Counter(value)
    group_lengths = [len(group) for group in _NOT_DIGIT.split(value) if group] or [0]
    digits = _NOT_DIGIT.sub("", value)
    compact = value.replace(" ", "")
    char_classes = [
        char.isdigit() + 2 * char.isupper() + 3 * char.islower() for char in value
    ]
    return [
        length,
        len(digits),
        *(char_classes.count(char_class) / length for char_class in range(4)),
        sum(left != right for left, right in zip(char_classes, char_classes[1:]))
        / length,
        sum(char_counts[char] for char in string.hexdigits) / length,
        sum(char_counts[char] for char in "aeiouAEIOU") / length,
        -sum(
            count / length * math.log2(count / length) for count in char_counts.values()
        ),
        *(char_counts[char] for char in " .-/:_("),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        int(digits[:1] or -1),
        13 <= len(digits) <= 19 and passes_luhn(digits),
        15 <= len(compact) <= 34
        and compact.isascii()
        and compact.isalnum()
        and iban_remainder(compact) == 1,
        bool(_KEY_PREFIX.match(value)),
        bool(_DATE.search(value)),
        "::" in value,
        " dot " in value.lower() or any(char_counts[char] for char in "[({@"),
        value.lower().endswith(("com", "org", "net", "edu", "gov")),
    ]


def _context_features(before: str, after: str) -> list[float]:
    nearest_words = _LETTERS.findall(before.lower())[:-4:-1]
    return [
        *(
            next(
                (3 - rank for rank, word in enumerate(nearest_words) if word in cues), 0
            )
            for cues in _CUES
        ),
        before.rstrip(" \"'").endswith(("=", ":")),
        before.endswith(('"', "'")),
        before[-1:].isalnum(),
        after[:1].isalnum(),
        before[-2:-1].isdigit(),
        after[1:2].isdigit(),
        before.endswith((".", "-", "/", "#", "$", ",")),
        after.startswith(("-", "/", ":")),
        "://" in before and after.startswith("@"),
    ]
