"""Tests for sequence packing: exact token IDs, optimal cut points and reassembling documents from pieces."""

import os
import random
import zlib
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from gaugebook.llm import queries
from gaugebook.llm.packing import (
    PackingSettings,
    assemble_sequences,
    choose_cuts,
    pack_documents,
)
from gaugebook.llm.tokenizing import BatchEncoder, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    vocabulary = Vocabulary.from_file(tokenizer_file)
    assert vocabulary.ranks
    return BatchEncoder(vocabulary)


def encode_as_batch(encoder, texts):
    token_ids, end_offsets = encoder.encode([text.encode() for text in texts])
    return [
        doc_token_ids.tolist()
        for doc_token_ids in np.split(token_ids, end_offsets[:-1])
    ]


def collect_sorted_pieces(pieces):
    return sorted(
        pieces.toArrow().to_pylist(),
        key=lambda piece: (piece["sequence_id"], piece["offset"]),
    )


FRAGMENTS = [
    *"    \n\t\r\x0b\x1c\x85\xa0\u3000'.!0",
    "'s",
    "'ll",
    "the",
    "Straße",
    "мир",
    "中",
    "😀",
    "<|endoftext|>",
]


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(max_examples=400, deadline=None, database=None)
def test_batch_encoding_matches_reference_tokenizer(encoder, tokenizer, texts):
    assert encode_as_batch(encoder, texts) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_one_and_two_byte_characters_match_reference_tokenizer(encoder, tokenizer):
    text = "".join(
        f" a{char}b {char}1 .{char}{char}." for char in map(chr, range(0x800))
    )
    assert encode_as_batch(encoder, [text]) == [
        tokenizer.encode(text, add_special_tokens=False).ids
    ]


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Two  Words.", "", generate_text(1)]
    expected = [
        Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert encode_as_batch(BatchEncoder(Vocabulary.from_file(path)), texts) == expected


@pytest.mark.parametrize("seed", range(8))
def test_cut_cost_matches_brute_force_minimum(seed):
    rng = random.Random(seed)
    positions = np.cumsum([0, *(rng.randint(1, 7) for _ in range(12))]).tolist()
    penalties = {position: rng.choice([0, 2, 9, 25]) for position in positions}

    def cost(cuts):
        return sum(
            10 - (end - start) + penalties[end] if end - start <= 10 else 1e9
            for start, end in pairwise(cuts)
        )

    candidates = (
        [0, *inner_cuts, positions[-1]]
        for n_cuts in range(12)
        for inner_cuts in combinations(positions[1:-1], n_cuts)
    )
    assert cost(choose_cuts(positions, list(penalties.values()), 10)) == min(
        map(cost, candidates)
    )


def test_pieces_reassemble_into_all_documents_in_order(
    spark, tokenizer, tokenizer_file
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 3 * seed) for seed in range(90)),
        "twin",
        "twin",
    ]
    doc_ids = [None, *(i**3 - 500 for i in range(len(texts) - 3)), 10**18, 10**18]
    docs = make_documents(spark, texts[::-1], doc_ids[::-1]).withColumn(
        "length", lit("own")
    )
    packing_settings = PackingSettings(
        max_length=128, docs_per_range=16, stretch_bytes=20_000
    )
    pieces = collect_sorted_pieces(
        pack_documents(docs, tokenizer_file, packing_settings)
    )
    assert pieces == collect_sorted_pieces(
        pack_documents(docs.repartition(3), tokenizer_file, packing_settings)
    )

    reassembled = []
    for _, sequence in groupby(pieces, lambda piece: piece["sequence_id"]):
        sequence_length = 0
        for piece in sequence:
            if piece["start"] == 0:
                reassembled.append((piece["doc_id"], piece["doc_tokens"], []))
            assert (piece["offset"], piece["start"]) == (
                sequence_length,
                len(reassembled[-1][2]),
            )
            reassembled[-1][2].extend(np.frombuffer(piece["token_ids"], "<u4").tolist())
            sequence_length += piece["length"]
        assert sequence_length <= 128
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert reassembled == [
        (doc_id, len(token_ids), token_ids)
        for doc_id, token_ids in zip(doc_ids, expected, strict=True)
    ]


def test_cuts_prefer_document_boundaries_then_sentence_boundaries(
    spark, tokenizer_file
):
    docs = make_documents(
        spark, ["a b c d.", "a b. c d.", "a b c d e f g. h i j k l m."]
    )
    pieces = pack_documents(
        docs, tokenizer_file, PackingSettings(max_length=10, truncation_step=1)
    )
    assert [
        (piece["doc_id"], piece["length"]) for piece in collect_sorted_pieces(pieces)
    ] == [(0, 6), (1, 7), (2, 8), (2, 8)]
    sequences = collect_sorted_by_id(
        assemble_sequences(pieces, max_length=10, pad_id=9), "sequence_id"
    )
    assert [len(row["token_ids"]) // 4 for row in sequences] == [10, 10, 8, 8]
    assert np.frombuffer(sequences[0]["token_ids"], "<u4")[5:].tolist() == [
        0,
        9,
        9,
        9,
        9,
    ]


def test_empty_input_returns_no_pieces(spark, tokenizer_file):
    assert pack_documents(make_documents(spark, []), tokenizer_file).isEmpty()


def test_sample_data_packs_with_low_padding_overhead(spark, sample_dir, tokenizer):
    docs = collect_sorted_by_id(queries.read_table(spark, sample_dir, "documents"))
    token_ids_by_doc = {
        doc["doc_id"]: [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0]
        for doc in docs
    }
    pieces = collect_sorted_pieces(queries.packed_pieces(spark, sample_dir))
    for piece in pieces:
        expected_ids = token_ids_by_doc[piece["doc_id"]][
            piece["start"] : piece["start"] + piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(np.array(expected_ids, "<u4").tobytes())
    total_tokens = sum(piece["length"] for piece in pieces)
    assert (
        sum(map(len, token_ids_by_doc.values()))
        == total_tokens
        > 0.98 * 1024 * len({piece["sequence_id"] for piece in pieces})
    )
