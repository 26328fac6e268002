"""Fast batch tokenization that produces exactly the same ids as the ``tokenizers`` library.

A byte-level BPE never merges a word with the space, newline or punctuation that follows it. Texts are
split at those boundaries, and each distinct chunk in a batch is encoded only once. Ordinary words go
through tiktoken, which applies the same merges several times faster. All other chunks, and all other
tokenizer types, fall back to ``tokenizers``.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern that a byte-level BPE applies before merging.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches the bytes of a short word of one- or two-byte characters, including its leading space or newline.
_ORDINARY_WORD = r"^[ \n][!-\xdf]{0,62}([!-~]|[\xc3-\xdf][\x80-\xbf])$"


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer and the per-token metadata that tasks need.

    ``ranks`` maps bytes to ids if the tokenizer is a plain byte-level BPE, and is otherwise None.
    """

    definition: str
    ranks: dict[bytes, int] | None
    ends_line: np.ndarray
    ends_sentence: np.ndarray
    begins_word: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Read a ``tokenizers`` JSON file. The file only needs to exist on the driver."""
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(definition)
        prefix_ids = tokenizer.encode("a", add_special_tokens=False).ids
        decoded = tokenizer.decode_batch(
            [
                [*prefix_ids, token]
                for token in range(max(tokenizer.get_vocab().values()) + 1)
            ]
        )
        return cls(
            definition,
            _byte_ranks(json.loads(tokenizer.to_str())),
            np.array([text.endswith("\n") for text in decoded]),
            np.array(
                [text.rstrip("\"')").endswith((".", "!", "?")) for text in decoded]
            ),
            np.array([text[1:2] == " " for text in decoded]),
        )

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the token offset just after each line or sentence, excluding the end of ``ids``."""
        return 1 + np.flatnonzero(
            self.ends_line[ids[:-1]]
            | (self.ends_sentence[ids[:-1]] & self.begins_word[ids[1:]])
        )


class BatchEncoder:
    """Encodes texts without adding special tokens. Literal special tokens get their ids, as in ``tokenizers``."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = None
        if vocabulary.ranks:
            self._words = tiktoken.Encoding(
                "words",
                pat_str=BYTE_LEVEL_PATTERN,
                mergeable_ranks=vocabulary.ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(len(vocabulary.ends_line), np.int64)
            self._token_bytes[list(vocabulary.ranks.values())] = [
                len(token) for token in vocabulary.ranks
            ]

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the UTF-8 texts and each text's exclusive end offset."""
        if self._words is None:
            ids, counts = self._encode_each(texts)
            return ids, np.cumsum(counts)

        data = np.frombuffer(b"".join(texts), np.uint8)
        text_ends = np.cumsum([len(text) for text in texts])
        boundaries = _chunk_boundaries(data, text_ends)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()

        flat_ids, counts, positions = self._encode_distinct(chunks.dictionary)
        id_lists = pa.LargeListArray.from_arrays(
            np.append(0, np.cumsum(counts)), flat_ids
        )
        ordered_ids = id_lists.take(positions[chunks.indices.to_numpy()])
        return (
            ordered_ids.values.to_numpy(),
            ordered_ids.offsets.to_numpy()[np.searchsorted(boundaries, text_ends)],
        )

    def _encode_distinct(
        self, chunks: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the chunks' token ids and token counts, ordinary words first, and each chunk's index in that order."""
        is_word = pc.match_substring_regex(chunks, _ORDINARY_WORD)
        for added_token in self._tokenizer.get_added_tokens_decoder().values():
            is_word = pc.and_not(
                is_word, pc.match_substring(chunks, added_token.content)
            )
        is_word = is_word.to_numpy(zero_copy_only=False)

        words = chunks.filter(is_word)
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), pa.scalar(b"", words.type)
        )[0].as_py()
        word_ids = self._words.encode_to_numpy(joined.decode(), disallowed_special=())
        word_byte_ends = np.cumsum(pc.binary_length(words).to_numpy())
        word_token_ends = np.searchsorted(
            np.cumsum(self._token_bytes[word_ids]), word_byte_ends, side="right"
        )
        other_ids, other_counts = self._encode_each(chunks.filter(~is_word).to_pylist())

        counts = np.concatenate([np.diff(word_token_ends, prepend=0), other_counts])
        positions = (
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )
        return np.concatenate([word_ids, other_ids]), counts, positions

    def _encode_each(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text at a time: a batch call would start a thread per core in every task.
        ids = [
            np.array(
                self._tokenizer.encode(text.decode(), add_special_tokens=False).ids,
                np.uint32,
            )
            for text in texts
        ]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), np.array(
            [len(text_ids) for text_ids in ids], np.int64
        )


def _chunk_boundaries(data: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Return byte offsets of text boundaries and of splits the byte-level pattern makes regardless of wider context."""
    before, after = data[:-1], data[1:]
    is_visible = (before > ord(" ")) & (before <= ord("~"))
    # These are the UTF-8 lead bytes for U+00C0 to U+07FF, a range that contains no whitespace.
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_letter = (before >= ord("a")) & (before <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & ((after == ord(" ")) | (after == ord("\n")))
    is_boundary[1:-1] |= is_letter & ((after == ord(".")) | (after == ord(",")))
    is_boundary[0] = is_boundary[text_ends] = True
    return np.flatnonzero(is_boundary)


def _byte_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE whose ids follow merge order. Otherwise return None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer["use_regex"]
        or any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or any(
            token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n.,")
            for token in added_tokens
        )
    ):
        return None
    # Printable bytes map to themselves; the rest map to consecutive characters starting at U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    unprintable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable)
    }
    merged = ["".join(pair) for pair in model["merges"]]
    merged_ids = [model["vocab"][token] for token in merged]
    if not char_to_byte.keys() <= model["vocab"].keys() or merged_ids != sorted(
        set(merged_ids)
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged]
    }
