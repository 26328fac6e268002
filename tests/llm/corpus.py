"""Small synthetic text corpora for tests."""

import random

from tests.rows import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "en": "th ing er ly wh sh ea ou nd st".split(),
    "de": "sch ung keit pf tz ch ä ü ß ge".split(),
    "ru": "ст ов ни ра ко ый ть же пр ю".split(),
}


def generate_text(seed, num_words=80, lang="en"):
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(f"{seed} {lang}")

    def generate_word():
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) + "." * (
            rng.random() < 0.12
        )

    return " ".join(generate_word() for _ in range(num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00",
    "😀 é\xa0ß İ",
    "a" * 200_000,
    generate_text("long", 40_000),
]


def make_documents(spark, texts, ids=None, **columns):
    """Build a documents DataFrame. IDs default to 0, 1, ...; other columns are passed as lists or left null."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": None if text is None else len(text)}
        | {name: values[index] for name, values in columns.items()}
        for index, (doc_id, text) in enumerate(zip(ids, texts, strict=True))
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def collect_sorted_by_id(df, id_col="doc_id"):
    """Collect rows as dicts sorted by ``id_col``, with nulls last."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[id_col] is None, row[id_col])
    )


def reference_component_labels(num_nodes, edges):
    """Label each node with the smallest node ID in its connected component, using union-find."""
    parents = list(range(num_nodes))

    def find(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parents[high] = low
    return [find(node) for node in range(num_nodes)]
