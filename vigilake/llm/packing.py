"""Pack documents into fixed-capacity token sequences, preserving their order.

The documents' tokens form one stream, and the only choice is where to cut it. A cut costs the padding that it
leaves, plus a penalty if it splits a document. Dynamic programming finds the minimum-cost cuts; since consecutive
cuts must be at most one capacity apart, a monotonic queue makes each step amortised constant time.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)

from vigilake.llm.frames import sanitize_text
from vigilake.llm.tokenizer import default_tokenizer_path, encoder
from vigilake.llm.workers import pack_arrays, ship_package, rebatch_by_text_size

_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Penalties are expressed as an equivalent number of padding tokens.

    Args:
        separator: The token id appended to every document.
        sentence_penalty: The cost of a cut inside a document, between two sentences or lines.
        forced_penalty: The cost of a cut inside a sentence, allowed only if that sentence exceeds the capacity.
    """

    capacity: int = 1024
    separator: int = 0
    sentence_penalty: int = 8
    forced_penalty: int = 32

    def __post_init__(self):
        if self.capacity < 1 or min(self.sentence_penalty, self.forced_penalty) < 0:
            raise ValueError(
                "the capacity must be positive and the penalties not negative"
            )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], capacity: int
) -> list[int]:
    """Return the subset of `positions`, including the first and last, that minimises padding plus penalties.

    Positions must be ascending, with neighbours at most `capacity` apart. Padding is the total capacity minus the
    token count, which is fixed, so every sequence simply costs `capacity`. Ties go to the later cut.
    """
    costs = [0] * len(positions)
    previous = [0] * len(positions)
    window = deque([0])
    for cut in range(1, len(positions)):
        window_start = positions[cut] - capacity
        while positions[window[0]] < window_start:
            window.popleft()
        previous[cut] = best = window[0]
        costs[cut] = cost = costs[best] + capacity + penalties[cut]
        while costs[window[-1]] >= cost:
            window.pop()
        window.append(cut)
    path = [len(positions) - 1]
    while path[-1]:
        path.append(previous[path[-1]])
    return [positions[cut] for cut in reversed(path)]


@cache
def _build_sentence_boundary_flags(tokenizer: str) -> np.ndarray:
    """Build three flags per token id: always ends a sentence, ends one if a space follows, and starts with a space."""
    terminators = tuple(char.encode() for char in "\n。！？")
    flags = np.zeros((3, encoder(tokenizer).size), bool)
    for token, token_id in encoder(tokenizer).ids_by_bytes.items():
        has_end_punctuation = token.rstrip(b"\"')]").endswith((b".", b"!", b"?"))
        flags[:, token_id] = (
            token.endswith(terminators),
            has_end_punctuation,
            token.startswith(b" "),
        )
    return flags


def find_candidate_cuts(
    sentence_ends: np.ndarray, doc_offsets: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the allowed cut positions and their penalties, given a stream's sentence ends and document offsets."""
    positions = np.union1d(sentence_ends, doc_offsets)
    penalties = np.full(len(positions), config.sentence_penalty)
    penalties[np.searchsorted(positions, doc_offsets)] = 0
    stride = max(config.capacity // 128, 1)
    too_long = np.flatnonzero(np.diff(positions) > config.capacity)
    forced_cuts = np.concatenate(
        [
            positions[:0],
            *(
                np.arange(positions[i] + stride, positions[i + 1], stride)
                for i in too_long
            ),
        ]
    )
    insert_indices = np.searchsorted(positions, forced_cuts)
    return np.insert(positions, insert_indices, forced_cuts), np.insert(
        penalties, insert_indices, config.forced_penalty
    )


def _pack_batch(
    docs: pa.RecordBatch, first_sequence_id: int, config: PackingConfig, tokenizer: str
) -> pa.RecordBatch:
    ids, text_offsets = encoder(tokenizer).encode(docs["text"])
    is_terminator, has_end_punctuation, has_leading_space = (
        _build_sentence_boundary_flags(tokenizer)
    )
    is_sentence_end = np.zeros(len(ids) + 1, bool)
    is_sentence_end[1:-1] = (
        is_terminator[ids[:-1]]
        | has_end_punctuation[ids[:-1]] & has_leading_space[ids[1:]]
    )
    is_sentence_end[text_offsets] = False
    sentence_ends = np.flatnonzero(is_sentence_end)

    # Each inserted separator shifts all later positions by one.
    stream = np.insert(ids, text_offsets[1:], config.separator)
    doc_offsets = text_offsets + np.arange(len(text_offsets))
    positions, penalties = find_candidate_cuts(
        sentence_ends + np.searchsorted(text_offsets[1:], sentence_ends),
        doc_offsets,
        config,
    )
    cuts = np.array(
        find_optimal_cuts(positions.tolist(), penalties.tolist(), config.capacity)
    )

    segment_offsets = np.union1d(cuts, doc_offsets)
    starts = segment_offsets[:-1]
    lengths = np.diff(segment_offsets)
    doc_indices, sequence_indices = (
        np.searchsorted(offsets, starts, "right") - 1 for offsets in (doc_offsets, cuts)
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "length": lengths,
            "ids": pack_arrays(stream.astype("<u4", copy=False), lengths),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - cuts[sequence_indices],
        }
    )


def pack_documents(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    tokenizer: str | None = None,
) -> DataFrame:
    """Encode documents with the byte-level BPE file `tokenizer`, and split them into segments assigned to sequences.

    Each segment has its `doc_id`, its `start` within that document's `doc_tokens` tokens, its `length`, its `ids` as
    little-endian unsigned 32-bit integers, and its `offset` in the sequence `sequence_id`. Other columns are dropped.

    No shuffle is performed. Sequence ids increase in the row order of `docs`, with gaps between partitions, so sort
    or mix the input first. Cuts are optimal within each batch of about 4 MB of text, and sequences never span batches.

    A null or empty text produces only the separator, and a long one spans as many sequences as it needs. Every row
    is packed, including duplicates and rows with a null id. Empty input gives empty output.
    """
    ship_package(docs.sparkSession)
    tokenizer = tokenizer or default_tokenizer_path()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = 0
        for batch in rebatch_by_text_size(batches):
            segments = _pack_batch(
                batch,
                max(next_sequence_id, batch["partition"][0].as_py() << 32),
                config,
                tokenizer,
            )
            next_sequence_id = segments["sequence_id"][-1].as_py() + 1
            yield segments

    rows = docs.select(
        col("doc_id").cast("long"), sanitize_text(), spark_partition_id()
    )
    return rows.toDF("doc_id", "text", "partition").mapInArrow(
        pack_partition, _PIECES_SCHEMA
    )


def assemble_sequences(
    segments: DataFrame, config: PackingConfig = PackingConfig(), padding: int = 0
) -> DataFrame:
    """Concatenate the segments that `pack_documents` produced with `config` into one training row per `sequence_id`.

    `ids` holds `n_tokens` tokens, right-padded to the capacity with the token id `padding`. `doc_ids` and `offsets`
    mark where each segment starts, so that cross-document attention can be masked. Empty input gives empty output.
    """
    sorted_segments = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = segments.groupBy("sequence_id").agg(
        sorted_segments, F.sum("length").alias("n_tokens")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        rpad(
            concatenated_ids, 4 * config.capacity, lit(padding.to_bytes(4, "little"))
        ).alias("ids"),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
