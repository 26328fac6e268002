"""Generate synthetic training data for the PII detector from an unlabelled corpus.

Synthetic PII and hard negatives are inserted into sentences from the corpus, so the model learns
formats and cue words in the kind of text it will see at inference time. All values are random.
"""

import string
import zlib
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, inline, lit

from gaugebook.llm.columns import hash_sample, map_texts
from gaugebook.llm.pii_candidates import Span, iban_remainder, passes_luhn
from gaugebook.sources.scratch import materialize

_DATE_TEMPLATES = (
    "19##-0#-1#|2#.0#.19##|0#/1#/19##|N/N/200#|1# March 19##|June N, 19##|200#-1#-0#"
)
_PASSWORD_CONTEXTS = "password is {}|password was {}|password {}|Passwort ist {}|passphrase is {}|passphrase was {}"

# Each entry is (kind, contexts, value templates); "|" separates alternatives and {} marks the value in a context.
# Template symbols: "#" digit, "N" digit from 2 to 9, "%" hex digit, "^" uppercase letter or digit, "*" letter or digit,
# "&" letter, "~" word from the document, "§" capitalised word. {n} repeats the preceding symbol n times.
PII_TEMPLATES = (
    (
        "email_spelled",
        "{}|contact {}|email: {}|write to {}",
        "~ [at] ~ [dot] com|~.~(at)~(dot)org|~## at ~ dot com|~ @ ~.net|~[at]~.de|~ dot ~ at ~ dot ~ dot edu",
    ),
    (
        "email_accented",
        "{}|mail {}|Kontakt: {}",
        "~ü~@~.de|é~.~@~.fr|~@~ö~.com|~.~ñ~@~.org",
    ),
    (
        "ipv6",
        "{}|client {}|login from {}|IP: {}",
        "2%{3}:%{4}:%{4}:%{4}:%{4}:%{4}:%{4}:%{4}|2%{3}:%{3}::%{4}:%{3}|fe80::%{4}:%{3}:%{4}|2%{3}:%{3}::%",
    ),
    (
        "card_embedded",
        "{} 12/29|card {} 04/27|visa: {} 315|paid 2 {}|2024 {}",
        "4#{15}|5#{15}|37#{13}|4### #### #### ####|5###.####.####.####|4###-####-####-####",
    ),
    (
        "phone_local",
        "{}|{}|call {}|Tel. {}|phone: {}|fax {}|call me at {}",
        "(###) N##-####|N##-N##-####|N##.N##.####|0# ## ## ## ##|0## #### ####|(0###) #{6}|0##/#{7}",
    ),
    (
        "phone_local",
        "call {}|Tel. {}|phone: {}|mobile {}",
        "N#{9}|N##-####|N## ### ###|0#{10}",
    ),
    (
        "phone_local",
        "{} 20240315|call {} 90210 4711",
        "+1 (###) N##-####|+1-N##-N##-####|+N# N## N## ####",
    ),
    ("ssn", "{}|SSN {}|social security number: {}", "###-##-####"),
    ("ssn", "SSN {}|social security {}", "#{9}|### ## ####"),
    (
        "iban",
        "{}|IBAN {}|account: {}",
        "DE00#{18}|FR00 #{4} #{4} #{4} #{4} #{4} ###|ES00#{20}|GB00^{4}#{14}",
    ),
    (
        "secret",
        '{}|{}|key {}|token={}|api_key = "{}"',
        "AKIA^{16}|AKIA^{16}|ASIA^{16}|ghp_*{36}|sk-*{40}|xoxb-#{11}-*{24}|AIza*{35}",
    ),
    (
        "secret",
        """password={}|token = "{}"|secret: {}|api_key='{}'|DB_PASSWORD={}|"password": "{}"|pwd={}|password is {}""",
        "%{12}|%{16}|%{20}|%{32}|%{40}|%{64}|*{8}|*{12}|*{24}|^{20}|^{40}|~##!|~~####",
    ),
    ("secret", _PASSWORD_CONTEXTS, "&{8}|&{10}|&{14}|&{20}|*{8}|*{12}"),
    (
        "secret",
        "{}|Authorization: Bearer {}|token={}",
        "eyJ*{33}.eyJ*{60}.*{43}|eyJ*{17}.*{40}.*{20}-*{22}",
    ),
    (
        "secret",
        "postgres://app:{}@db/main|redis://:{}@cache:6379|https://me:{}@localhost",
        "*{8}|*{20}|~#|~#!~|~~",
    ),
    (
        "birth_date",
        "born {}|born on {}|DOB: {}|date of birth: {}|geboren am {}|née le {}|nacido el {}",
        _DATE_TEMPLATES,
    ),
    (
        "street",
        "{}|{}|lives at {}|address: {}|ship to {}",
        "N# § Street|N## § § Ave|N### § Road|N § Lane|§strasse N#|§weg N|N# rue de §|N, avenue § §|Calle § N#",
    ),
)

# Hard negatives: non-PII text that also matches the candidate patterns.
NON_PII_TEMPLATES = (
    (
        None,
        "{}|{}|order {}|invoice no {}|serial: {}|id={}|#{}",
        "#{7}|#{9}|N#{9}|#{11}|#{16}",
    ),
    (
        None,
        "{} 12/29|{} 315|2024 {}",
        "#{14}|#{16}|4#{15}|#### #### #### ####|####.####.####.####",
    ),
    (
        None,
        "order {}|part {}|ref {}|ticket {}",
        "###-##-####|N##-####|^^##^{12}|####-####-####-####",
    ),
    (
        None,
        "{}|on {}|date: {}",
        "20##-0#-1#|1#.0#.19##|0#/2#/20##|19##-20##|20##-1#-0# 1#:3#:0#|1#:2#:4#",
    ),
    (None, "{}|on {}|date: {}|published {}|am {}|le {}", _DATE_TEMPLATES),
    (None, "chapter {}|page {}", "N# § Road|N § § Street"),
    (None, _PASSWORD_CONTEXTS, "~~|~~~|§~"),
    (
        None,
        "{}|total {}|${}",
        "N ### ###|##.###.###|#.#{8}|#{5}.##|## ## ##|### #### ## ###|N##-N###",
    ),
    (None, "{}|ISBN {}|version {}", "978-#-##-#{6}-#|978#{10}|##.#.####.###|#.##.#{5}"),
    (
        None,
        '{}|commit {}|sha256: {}|checksum = "{}"',
        "%{32}|%{40}|%{64}|%{8}-%{4}-%{4}-%{4}-%{12}",
    ),
    (
        None,
        '{}|note: {}|name={}|password: {}|key = "{}"',
        "~~|~~~~~|~_~_~_~|~-~-~-~|<~_~>|x{12}",
    ),
    (None, "{}|mail: {}|url={}", "mailto:~@~.org?~|http://1#.1#.#.##/~/~|<~@~.com>/~~"),
    (
        None,
        "{}|see {}",
        "https://~.org/~/~/####|/~/~/~/~#|~ at ~.com|~ at ~.~|~ at ~ dot ~|%%:%%:%%:%%",
    ),
)

INSERTIONS_PER_TEXT = 12
UPPERCASE_FRACTION = 0.1
MAX_WORD_LENGTH = 24

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

_ALPHABETS = {
    "#": string.digits,
    "N": string.digits[2:],
    "%": string.hexdigits[:16],
    "^": string.ascii_uppercase + string.digits,
    "&": string.ascii_letters,
    "*": string.ascii_letters + string.digits,
}


def generate_synthetic_examples(
    docs: DataFrame, n_texts: int = 1000, text: str = "text"
) -> DataFrame:
    """Generate about ``n_texts`` labelled rows (``text``, ``spans``) using words from at most ``n_texts`` documents.

    Documents are reused if the corpus is smaller than that. An empty corpus produces no rows.
    """
    texts_df = docs.select(coalesce(text, lit("")).alias("text"))
    sample_df = materialize(hash_sample(texts_df, n_texts, "text"), "sampled-texts")
    examples_per_doc = -(-n_texts // max(sample_df.count(), 1))
    schema = f"examples array<struct<text: string, spans: {SPANS_TYPE}>>"
    generated_df = sample_df.select(
        map_texts(
            lambda raw: (generate_document_examples(raw, examples_per_doc),),
            schema,
            "text",
        ).alias("written")
    )
    return generated_df.select(inline("written.examples"))


def generate_document_examples(
    raw: bytes, count: int = 1
) -> list[tuple[str, list[Span]]]:
    """Generate texts and their PII spans from a document's words, inserting one synthetic value per line."""
    # Reuse only plain words, so that real PII in the document isn't labelled as a negative.
    short_words = (
        word for word in raw.decode().split() if len(word) <= MAX_WORD_LENGTH
    )
    context_words = [
        word
        for word in short_words
        if word.rstrip(".,").isalpha() and word[1:].islower()
    ] or ["text"]
    template_words = [
        word.lower() for word in context_words if word.isascii() and word.isalpha()
    ] or ["name"]
    rng = Random(zlib.crc32(raw))
    return [_generate_example(context_words, template_words, rng) for _ in range(count)]


def _generate_example(
    context_words: list[str], template_words: list[str], rng: Random
) -> tuple[str, list[Span]]:
    text, spans = "", []
    for _ in range(INSERTIONS_PER_TEXT):
        kind, contexts, templates = rng.choice(
            rng.choice([PII_TEMPLATES, NON_PII_TEMPLATES])
        )
        value = _with_check_digits(
            kind, _fill_template(rng.choice(templates.split("|")), template_words, rng)
        )
        prefix, suffix = rng.choice(contexts.split("|")).split("{}")
        index = rng.randrange(len(context_words))
        before = " ".join(
            [*context_words[max(0, index - rng.randrange(8)) : index], prefix]
        )
        after = " ".join(
            [
                suffix + rng.choice(("", "", ".", ",")),
                *context_words[index : index + rng.randrange(8)],
            ]
        )
        if rng.random() < UPPERCASE_FRACTION:
            before = before.upper()
            value = value.upper()
            after = after.upper()
        if kind:
            spans.append(Span(kind, len(text + before), len(text + before + value)))
        text += f"{before}{value}{after}\n"
    return text, spans


def _fill_template(template: str, words: list[str], rng: Random) -> str:
    symbols = "".join(
        literal + literal[-1] * (int(count or 1) - 1)
        for literal, count, _, _ in string.Formatter().parse(template)
    )
    parts = (
        rng.choice(words if symbol in "~§" else _ALPHABETS.get(symbol, symbol))
        for symbol in symbols
    )
    return "".join(
        part.capitalize() if symbol == "§" else part
        for symbol, part in zip(symbols, parts)
    )


def _with_check_digits(kind: str | None, value: str) -> str:
    if kind == "iban":
        return (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02d}{value[4:]}"
        )
    if kind == "card_embedded":
        payload = "".join(filter(str.isdigit, value[:-1]))
        return value[:-1] + next(
            digit for digit in string.digits if passes_luhn(payload + digit)
        )
    return value
