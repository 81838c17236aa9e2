"""Compute each shingle's document frequency without shuffling one row per shingle.

Documents are grouped into batches of a few megabytes. Each batch sends its distinct shingles, sorted and packed, to
the tasks that own their hash ranges, and receives their totals in the same order. Document ids are therefore not
shuffled, responses contain no shingles, and a shingle common to most documents is sent only once per batch.

Within a range, shingles are identified by 32 bits, and totals saturate at 65,535. Collisions and saturation can both
distort the frequency order, but it stays consistent across documents, which is all that prefix filtering requires.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vigilake.llm.workers import pack_arrays

_COUNT_DTYPE = np.uint16


def _clip_counts(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, np.iinfo(_COUNT_DTYPE).max).astype(_COUNT_DTYPE)


def _unpack_arrays(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def compute_document_frequencies(
    texts: DataFrame,
    get_shingle_sets: Callable[[pa.Table], list[np.ndarray]],
    ranges: int,
) -> DataFrame:
    """Compute packed document frequencies per `batch` of `texts` and hash range, to be read by `lookup_frequencies`."""

    def count_batch_shingles(batch: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            np.concatenate(get_shingle_sets(batch)), return_counts=True
        )
        range_ids, lengths = np.unique(
            (shingles >> 32) * ranges >> 32, return_counts=True
        )
        return pa.table(
            {
                "batch": pa.repeat(batch["batch"][0], len(range_ids)),
                "hash_range": range_ids.astype(np.int64),
                "length": lengths,
                "shingles": pack_arrays(shingles.astype(np.uint32), lengths),
                "counts": pack_arrays(_clip_counts(counts), lengths),
            }
        )

    def sum_range_counts(range_counts: pa.Table) -> pa.Table:
        _, shingle_indices = np.unique(
            _unpack_arrays(range_counts["shingles"], np.uint32), return_inverse=True
        )
        totals = _clip_counts(
            np.bincount(
                shingle_indices, _unpack_arrays(range_counts["counts"], _COUNT_DTYPE)
            )
        )[shingle_indices]
        totals_by_batch = pack_arrays(totals, range_counts["length"].to_numpy())
        return range_counts.select(["batch", "hash_range"]).append_column(
            "totals", totals_by_batch
        )

    key_schema = "batch bigint, hash_range bigint"
    partial_counts = texts.groupBy("batch").applyInArrow(
        count_batch_shingles,
        f"{key_schema}, length bigint, shingles binary, counts binary",
    )
    return partial_counts.groupBy("hash_range").applyInArrow(
        sum_range_counts, f"{key_schema}, totals binary"
    )


def lookup_frequencies(
    sets: list[np.ndarray], frequencies: pa.Table
) -> list[np.ndarray]:
    """Return the document frequency of each shingle in `sets`, which must be all sets of one batch, in any order."""
    _, shingle_indices = np.unique(np.concatenate(sets), return_inverse=True)
    totals = _unpack_arrays(frequencies.sort_by("hash_range")["totals"], _COUNT_DTYPE)
    return np.split(
        totals[shingle_indices], np.cumsum([len(shingles) for shingles in sets])[:-1]
    )
