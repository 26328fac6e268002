"""Tests for detecting license notices and SPDX tags and for parsing license expressions."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from gaugebook.llm import queries
from gaugebook.llm.license_expressions import evaluate, leading_expression, to_postfix
from gaugebook.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, make_documents


@pytest.mark.parametrize(
    ("expression", "postfix", "terms"),
    [
        ("MIT OR GPL-2.0+ AND ISC", "mit gpl-2.0+ isc and or", "permissive"),
        ("(MIT OR ISC) AND GPL-3.0-only", "mit isc or gpl-3.0-only and", "copyleft"),
        (
            "ISC and GPL-2.0 WITH Linux-syscall-note",
            "isc gpl-2.0 linux-syscall-note with and",
            "weak_copyleft",
        ),
        (
            "GPL-2.0 WITH Font-exception-2.0",
            "gpl-2.0 font-exception-2.0 with",
            "copyleft",
        ),
        (
            "((CC-BY-NC-SA-4.0)) OR Mitten-1.0",
            "cc-by-nc-sa-4.0 mitten-1.0 or",
            "non_commercial",
        ),
        ("CC0-1.0 AND LicenseRef-own", "cc0-1.0 licenseref-own and", "unknown"),
    ],
)
def test_expressions_follow_operator_precedence(expression, postfix, terms):
    assert to_postfix(expression) == postfix.split()
    assert evaluate(postfix.split())[0] == terms


@pytest.mark.parametrize(
    "expression",
    ["", "MIT OR", "AND MIT", "MIT ISC", "(MIT", "MIT)", "()", "MIT (ISC)"],
)
def test_malformed_expressions_are_rejected(expression):
    with pytest.raises(ValueError):
        to_postfix(expression)


@pytest.mark.parametrize(
    ("expression", "rest"),
    [
        ("MIT", " This file is part of it"),
        ("Apache-2.0 OR MIT", ". ISC is not offered"),
        ("MIT", " and then we left"),
        ("GPL-2.0", " (see the file)"),
        ("(mit or isc) and LicenseRef-own", " with thanks"),
        ("mit or zlib", ""),
        ("MIT GPL-3.0", ""),
        ("MIT OR", ""),
        ("", ""),
    ],
)
def test_leading_expression_excludes_trailing_prose(expression, rest):
    assert leading_expression(expression + rest) == expression


def test_tags_and_notices_are_combined_into_one_expression(spark):
    expected = {
        "é /* SPDX-License-Identifier: (MIT OR GPL-2.0) */ x": (
            "(MIT OR GPL-2.0)",
            "permissive",
            ["gpl", "mit"],
        ),
        "<!-- SPDX-License-Identifier: MIT OR -->": ("unreadable", "unknown", []),
        "SPDX-License-Identifier: ISC\nSPDX-License-Identifier: Zlib.": (
            "ISC AND Zlib",
            "permissive",
            ["isc", "zlib"],
        ),
        "the GNU Lesser General\nPublic License": ("lgpl", "weak_copyleft", ["lgpl"]),
        "the GNU GPL or, if you prefer, the MIT license": (
            "gpl OR mit",
            "permissive",
            ["gpl", "mit"],
        ),
        "GPLv2 or later. Icons: MIT License": (
            "gpl AND mit",
            "copyleft",
            ["gpl", "mit"],
        ),
        "Licensed under CC BY-NC 4.0.": ("cc-by-nc", "non_commercial", ["cc-by-nc"]),
        "Creative Commons Attribution Non-Commercial 4.0": (
            "cc-by-nc",
            "non_commercial",
            ["cc-by-nc"],
        ),
        "Creative Commons Attribution-NoDerivs 3.0": (
            "cc-by-nd",
            "proprietary",
            ["cc-by-nd"],
        ),
        "Creative Commons Attribution-Share Alike 3.0": (
            "cc-by-sa",
            "copyleft",
            ["cc-by-sa"],
        ),
        "released under LGPL-2.1": ("lgpl", "weak_copyleft", ["lgpl"]),
        "SPDX-License-Identifier: CC-BY-NC-4.0 OR MIT": (
            "CC-BY-NC-4.0 OR MIT",
            "permissive",
            ["cc-by-nc", "mit"],
        ),
        "SPDX-License-Identifier: MIT The icons are GPL-3.0": (
            "gpl AND MIT",
            "copyleft",
            ["gpl", "mit"],
        ),
        "Tous droits réservés": (
            "all-rights-reserved",
            "proprietary",
            ["all-rights-reserved"],
        ),
        "submit license plates to mit licensees": (None, None, []),
    } | dict.fromkeys(EDGE_CASE_TEXTS, (None, None, []))
    rows = collect_sorted_by_id(
        scan_licenses(
            make_documents(spark, list(expected) * 2).withColumn("score", lit("old"))
        )
    )
    assert [(row["expression"], row["terms"], row["labels"]) for row in rows] == list(
        expected.values()
    ) * 2
    assert all(
        0 < row["score"] <= 1 if row["terms"] else row["score"] == 0 for row in rows
    )
    assert scan_licenses(make_documents(spark, [])).isEmpty()


def test_license_report_matches_naive_phrase_search(spark, tmp_path):
    rng = random.Random(1)
    words = [
        "MIT",
        "mit",
        "Apache",
        "license",
        "LICENSE",
        "lesser",
        "general",
        "public",
        "émit",
        "2",
    ]
    separators = [" ", " ", "\n", "-", "_, ", "\xa0", ""]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(60))
        for _ in range(200)
    ] + EDGE_CASE_TEXTS
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }

    for text, row in zip(
        texts,
        collect_sorted_by_id(queries.license_report(spark, str(tmp_path))),
        strict=True,
    ):
        tokens = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        matches = {
            i: label
            for i in range(len(tokens))
            for label, phrase in phrases.items()
            if tokens[i : i + len(phrase)] == phrase
        }
        assert (row["n_words"], row["n_base"]) == (len(tokens), len(matches))
        assert (row["first_word"], row["last_word"]) == (
            min(matches, default=None),
            max(matches, default=None),
        )
        assert row["base_labels"] == ",".join(sorted(set(matches.values())))
        assert set(matches.values()) <= set(row["labels"].split(","))
