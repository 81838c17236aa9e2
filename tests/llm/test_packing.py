from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_token_counts import REFERENCE_TOKENIZER, ids_of
from vigilake.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from vigilake.llm.workers import rebatch_by_text_size


def unpack_token_ids(row: dict) -> list[int]:
    return np.frombuffer(row["ids"], "<u4").tolist()


def validate_and_sort_pieces(pieces: list[dict], capacity: int) -> list[dict]:
    """Check that the pieces have no gaps or overflow and return them sorted by sequence and offset."""
    pieces = sorted(pieces, key=lambda piece: (piece["sequence_id"], piece["offset"]))
    for _, sequence_pieces in groupby(pieces, lambda piece: piece["sequence_id"]):
        offsets, lengths = zip(
            *((piece["offset"], piece["length"]) for piece in sequence_pieces)
        )
        assert (
            offsets == (0, *accumulate(lengths[:-1]))
            and sum(lengths) <= capacity
            and min(lengths) > 0
        )
    return pieces


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=9)
)
def test_optimal_cuts_match_brute_force_minimum_cost(segments):
    positions = [0, *accumulate(length for length, _ in segments)]
    penalties = [0, *(penalty for _, penalty in segments)]

    def compute_cost(cuts) -> float:
        paddings = [10 - (end - start) for start, end in pairwise(cuts)]
        return (
            sum(paddings) + sum(penalties[positions.index(cut)] for cut in cuts)
            if min(paddings) >= 0
            else np.inf
        )

    candidates = [
        [0, *inner, positions[-1]]
        for size in range(len(segments))
        for inner in combinations(positions[1:-1], size)
    ]
    result = find_optimal_cuts(positions, penalties, 10)
    assert result in candidates and compute_cost(result) == min(
        map(compute_cost, candidates)
    )


def test_rebatching_preserves_rows_and_ignores_input_batch_boundaries():
    batch = pa.record_batch({"text": ["x" * (7 * row % 90) for row in range(50)]})
    rebatched = [
        part["text"].to_pylist()
        for part in rebatch_by_text_size(
            [batch[:3], batch[3:3], batch[3:31], batch[31:]], 200
        )
    ]
    assert sum(rebatched, []) == batch["text"].to_pylist() and len(rebatched) > 10
    assert rebatched == [
        part["text"].to_pylist() for part in rebatch_by_text_size([batch], 200)
    ]


def test_packing_preserves_document_and_token_order(spark):
    rows = [
        *((90 - seed, generate_text(seed, 3 * seed)) for seed in range(1, 60)),
        *EDGE_CASE_ROWS,
    ]
    docs = with_conflicting_columns(make_df(spark, rows))
    pieces = validate_and_sort_pieces(
        records(pack_documents(docs, PackingConfig(256, separator=7))), 256
    )
    reconstructed = []
    for piece in pieces:
        reconstructed += (
            [(piece["doc_id"], piece["doc_tokens"], [])] if piece["start"] == 0 else []
        )
        assert (piece["start"], piece["length"]) == (
            len(reconstructed[-1][2]),
            len(unpack_token_ids(piece)),
        )
        reconstructed[-1][2].extend(unpack_token_ids(piece))
    assert reconstructed == [
        (doc_id, len(ids_of(text)) + 1, [*ids_of(text), 7]) for doc_id, text in rows
    ]


def test_splits_at_sentence_boundaries_unless_penalty_is_high(spark):
    docs = make_df(
        spark, [(seed, generate_text(seed, 40 + 2 * seed)) for seed in range(40)]
    )
    pieces = records(pack_documents(docs, PackingConfig(512)))
    truncated = [
        piece
        for piece in pieces
        if piece["start"] + piece["length"] < piece["doc_tokens"]
    ]
    assert truncated and all(
        REFERENCE_TOKENIZER.decode(unpack_token_ids(piece))[-1] in ".\n"
        for piece in truncated
    )
    assert (
        pack_documents(docs, PackingConfig(512, sentence_penalty=10**6)).count() == 40
    )


def test_assembled_sequences_are_padded_and_preserve_token_order(spark):
    config = PackingConfig(128, separator=7)
    pieces = pack_documents(make_df(spark, EDGE_CASE_ROWS), config)
    sequences = records(
        assemble_sequences(pieces, config, padding=50_256).orderBy("sequence_id")
    )
    assert all(
        unpack_token_ids(row)[row["n_tokens"] :] == [50_256] * (128 - row["n_tokens"])
        for row in sequences
    )
    token_ids = [
        token for row in sequences for token in unpack_token_ids(row)[: row["n_tokens"]]
    ]
    assert token_ids == [
        token for _, text in EDGE_CASE_ROWS for token in (*ids_of(text), 7)
    ]
    doc_offsets = [
        pair
        for row in sequences
        for pair in zip(row["doc_ids"], row["offsets"], strict=True)
    ]
    assert doc_offsets == [
        (piece["doc_id"], piece["offset"])
        for piece in validate_and_sort_pieces(records(pieces), 128)
    ]
    assert assemble_sequences(pieces.limit(0), config).isEmpty()


def test_packing_handles_empty_input_and_null_text(spark):
    assert pack_documents(make_df(spark, [])).isEmpty()
    assert [
        unpack_token_ids(piece)
        for piece in records(pack_documents(make_df(spark, [(1, None)])))
    ] == [[0]]
