"""Pack documents into training sequences in order, choosing cut points by dynamic programming.

The corpus is range-partitioned by id, and the ranges are packed in parallel. Texts are shuffled once
and tokenised after the shuffle, since token ids take more space than text. Each task streams its
ranges in chunks of a few megabytes. Every chunk starts a new sequence, which wastes about half a
sequence per 1,500.
"""

from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    from_json,
    get,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from gaugebook.llm.columns import slice_by_byte_size, hash_sample, to_utf8_bytes
from gaugebook.llm.hot_keys import hot_key_threshold
from gaugebook.llm.tokenizing import BatchEncoder, Vocabulary

# Range bounds are estimated from a sample of at most MAX_SAMPLED_IDS ids. Past that cap, ranges grow larger.
SAMPLED_IDS_PER_RANGE = 32
MAX_SAMPLED_IDS = 4_000_000

_MIN_ID = -(2**63)
_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, token_ids binary"


@dataclass(frozen=True)
class PackingSettings:
    """Sequence packing settings. Penalties are measured in padding tokens; cuts between documents have none.

    Attributes:
        max_length: Maximum number of tokens per sequence.
        end_id: Token id appended to every document.
        sentence_penalty: Penalty for cutting a document at a sentence or line boundary.
        truncation_penalty: Penalty for cutting inside a sentence.
        truncation_step: Number of tokens between candidate cut points inside a sentence.
        docs_per_range: Approximate number of documents per id range.
        stretch_bytes: Approximate size of each chunk of text that is tokenised and packed at once.
    """

    max_length: int = 1024
    end_id: int = 0
    sentence_penalty: int = 8
    truncation_penalty: int = 48
    truncation_step: int = 32
    docs_per_range: int = 4096
    stretch_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if (
            min(
                self.max_length,
                self.truncation_step,
                self.docs_per_range,
                self.stretch_bytes,
            )
            < 1
        ):
            raise ValueError("lengths and sizes must be positive")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    settings: PackingSettings = PackingSettings(),
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Tokenise documents in integer id order and split them into pieces assigned to sequences.

    Returns one row per piece:
        doc_id, start, length: The document id, the piece's token offset in it, and the piece's token count.
        doc_tokens: The document's total token count, including the trailing ``end_id``.
        sequence_id, offset: The piece's sequence and offset in it. Sequence ids are increasing but not consecutive.
        token_ids: The token ids, encoded as little-endian uint32.

    Every token belongs to exactly one piece. A null or empty text yields only ``end_id``, and a long text
    spans as many sequences as needed. Null ids sort first. Rows with duplicate ids are all packed, ordered
    by text. A hot id with more rows than fit in one range is first salted by hash across several ranges.
    """
    vocabulary = Vocabulary.from_file(tokenizer_file)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, next_sequence_id = None, 0
        for id_range, doc_ids, texts in _iter_document_chunks(
            batches, settings.stretch_bytes
        ):
            encoder = encoder or BatchEncoder(vocabulary)
            pieces = _build_pieces_batch(
                doc_ids,
                *encoder.encode(texts),
                max(next_sequence_id, id_range << 40),
                vocabulary,
                settings,
            )
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces

    input_df = docs.select(
        col(doc_id).cast("bigint").alias("doc_id"), to_utf8_bytes(text).alias("text")
    )
    return _partition_by_id_range(input_df, settings.docs_per_range).mapInArrow(
        pack_partition, _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, max_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence: ``sequence_id``, ``n_tokens``, ``doc_ids`` and ``token_ids``.

    Sequences are padded to ``max_length``, except those with a power-of-two length, which can be batched as is.
    """
    parts = array_sort(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(max_length - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(F.repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    tokens = aggregate(
        "parts", lit(b""), lambda acc, part: concat(acc, part["token_ids"])
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        concat(tokens, padding).alias("token_ids"),
    )


def choose_cuts(
    positions: Sequence[int], penalties: Sequence[int], max_length: int
) -> list[int]:
    """Select the cut points from ``positions`` that minimise total padding plus penalties.

    Total padding is ``max_length`` per sequence minus the fixed token count. The cost of a cut is therefore
    its penalty, plus ``max_length``, plus the minimum cost of a cut in the preceding ``max_length`` tokens.
    A monotonic queue tracks this sliding-window minimum, so the search runs in linear time. Ties go to the
    later cut. Positions must ascend from 0 to the token count, at most ``max_length`` apart.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, max_length, 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position:
            queue.popleft()
        min_cost, _, predecessors[index] = queue[0]
        cost = min_cost + max_length + penalties[index]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position + max_length, index))

    cuts, index = [], len(positions) - 1
    while index:
        cuts.append(positions[index])
        index = predecessors[index]
    return [0, *reversed(cuts)]


def _partition_by_id_range(df: DataFrame, docs_per_range: int) -> DataFrame:
    """Bucket rows into evenly sized id ranges, assign the ranges to partitions round-robin, and sort each partition.

    Range bounds depend only on the ids. A hot id is the bound of as many ranges as its rows require.
    """
    row_count = df.count()
    sample_size = min(
        row_count * SAMPLED_IDS_PER_RANGE // docs_per_range, MAX_SAMPLED_IDS
    )
    sampled_ids = (
        hash_sample(df.select("doc_id").dropna(), sample_size, "doc_id", row_count)
        .toArrow()[0]
        .to_numpy()
    )
    step = min(SAMPLED_IDS_PER_RANGE, docs_per_range)
    range_key = coalesce("doc_id", lit(_MIN_ID))
    hot_ids_df = (
        df.groupBy(range_key)
        .count()
        .filter(col("count") > max(hot_key_threshold(row_count), docs_per_range))
    )
    salt_counts = {
        hot_id: -(-count // docs_per_range) for hot_id, count in hot_ids_df.collect()
    }
    bounds = np.union1d(
        np.sort(sampled_ids)[step::step], np.array(list(salt_counts), np.int64)
    )
    range_offsets = np.cumsum(
        [0, *(salt_counts.get(bound, 1) for bound in bounds.tolist())]
    )

    salted_df = _salt_hot_ids(
        df.withColumn("place", range_key), salt_counts, docs_per_range
    )
    id_range = get(
        _array_literal(range_offsets), _search_sorted(bounds, col("place"))
    ) + col("part")
    n_partitions = min(
        int(range_offsets[-1]) + 1,
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        salted_df.select(
            "doc_id", "text", id_range.cast("int").alias("id_range"), "copies"
        )
        .repartitionById(n_partitions, "id_range")
        .sortWithinPartitions("id_range", "doc_id", "text")
    )


def _salt_hot_ids(
    df: DataFrame, salt_counts: Mapping[int, int], docs_per_range: int
) -> DataFrame:
    """Add ``part``, a salt selecting one of the id's ranges, and ``copies``, the number of input rows represented.

    Hashing can't separate exact duplicates, so for hot ids they are counted and distributed in range-sized groups.
    """
    unsalted_df = df.withColumns({"part": lit(0), "copies": lit(1)})
    if not salt_counts:
        return unsalted_df
    is_hot = col("place").isin(*salt_counts)
    count = col("count")
    n_salts = map_from_arrays(
        _array_literal(list(salt_counts)), _array_literal(list(salt_counts.values()))
    )[col("place")]
    counts_df = df.filter(is_hot).groupBy(*df.columns).count()
    salted_df = counts_df.withColumn(
        "dealt", explode(sequence(lit(0), count - 1, lit(docs_per_range)))
    ).select(
        *df.columns,
        pmod(
            pmod(xxhash64("text"), n_salts) + floor(col("dealt") / docs_per_range),
            n_salts,
        ).alias("part"),
        least(count - col("dealt"), lit(docs_per_range)).alias("copies"),
    )
    return unsalted_df.filter(~is_hot).unionByName(salted_df)


def _array_literal(numbers: Sequence[int]) -> Column:
    """Build a constant array that uses a single literal in the query plan, regardless of its length."""
    return from_json(lit(str([int(number) for number in numbers])), "array<bigint>")


def _search_sorted(bounds: np.ndarray, value: Column) -> Column:
    """Count the sorted bounds less than ``value`` using binary search. Returns 0 for null."""
    bounds_array = _array_literal(bounds)
    steps = lit([1 << power for power in range(len(bounds).bit_length(), -1, -1)])

    def advance(rank: Column, step: Column) -> Column:
        return when(get(bounds_array, rank + step - 1) < value, rank + step).otherwise(
            rank
        )

    return aggregate(steps, lit(0), advance)


def _iter_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield the id, text and id range of each document, repeated ``copies`` times."""
    for batch in batches:
        for row_slice in slice_by_byte_size(batch["text"]):
            for *document, copies in zip(
                *(column[row_slice].to_pylist() for column in batch.columns)
            ):
                yield from repeat(document, copies)


def _iter_document_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[int, list[int | None], list[bytes]]]:
    """Yield consecutive documents from the same id range in chunks of about ``chunk_bytes`` bytes."""
    current_range = 0
    doc_ids = []
    texts = []
    buffered_bytes = 0
    for doc_id, text, id_range in _iter_documents(batches):
        if doc_ids and (id_range != current_range or buffered_bytes >= chunk_bytes):
            yield current_range, doc_ids, texts
            doc_ids, texts, buffered_bytes = [], [], 0
        current_range = id_range
        buffered_bytes = buffered_bytes + len(text) + 1
        doc_ids.append(doc_id)
        texts.append(text)
    if doc_ids:
        yield current_range, doc_ids, texts


def _build_pieces_batch(
    doc_ids: list[int | None],
    token_ids: np.ndarray,
    text_ends: np.ndarray,
    first_sequence_id: int,
    vocabulary: Vocabulary,
    settings: PackingSettings,
) -> pa.RecordBatch:
    sentence_ends = vocabulary.sentence_ends(token_ids)
    sentence_ends += np.searchsorted(text_ends, sentence_ends, side="right")
    token_stream = np.insert(token_ids, text_ends, settings.end_id).astype(
        "<u4", copy=False
    )
    doc_offsets = np.append(0, text_ends + np.arange(1, len(text_ends) + 1))
    cuts = np.array(
        choose_cuts(
            *_candidate_cuts(doc_offsets, sentence_ends, settings), settings.max_length
        )
    )

    piece_offsets = np.union1d(cuts, doc_offsets)
    doc_indices = np.searchsorted(doc_offsets, piece_offsets[:-1], side="right") - 1
    sequence_indices = np.searchsorted(cuts, piece_offsets[:-1], side="right") - 1
    buffers = [None, pa.py_buffer(4 * piece_offsets), pa.py_buffer(token_stream)]
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()).take(doc_indices),
            "start": piece_offsets[:-1] - doc_offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": piece_offsets[:-1] - cuts[sequence_indices],
            "token_ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )


def _candidate_cuts(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, settings: PackingSettings
) -> tuple[list[int], list[int]]:
    """Return the positions where a sequence may end and their penalties."""
    is_boundary = np.zeros(doc_offsets[-1] + 1, bool)
    is_boundary[doc_offsets] = is_boundary[sentence_ends] = True
    boundaries = np.flatnonzero(is_boundary)

    step = min(settings.truncation_step, settings.max_length)
    cut_counts = np.append(-(-np.diff(boundaries) // step), 1)
    step_indices = np.arange(cut_counts.sum()) - np.repeat(
        np.cumsum(cut_counts) - cut_counts, cut_counts
    )
    positions = np.repeat(boundaries, cut_counts) + step * step_indices
    penalties = np.where(
        step_indices > 0, settings.truncation_penalty, settings.sentence_penalty
    )
    penalties[np.searchsorted(positions, doc_offsets)] = 0
    return positions.tolist(), penalties.tolist()
