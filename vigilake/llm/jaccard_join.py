"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). With shingles sorted by
ascending document frequency, two similar sets must share one of their first few, their *prefix*. Sets are joined on
prefix shingles, candidates are pruned by the length, positional and suffix filters, and each remaining pair is
verified once.

Shingles are 64-bit hashes throughout. The probability of a hash collision within a pair is below 10^-8 even for
texts of 100,000 words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    coalesce,
    col,
    expr,
    first,
    greatest,
    least,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from vigilake.functions.columns import all_not_null, evaluate_once, zero_if_null
from vigilake.llm.frames import (
    document_key,
    materialization_settings,
    unique_column_name,
    sanitize_text,
    join_document_results,
    deduplicate_documents,
)
from vigilake.llm.linking import (
    linked_groups,
    build_paired_node_lookup,
    find_cross_component_pairs,
    join_node_attributes,
    with_pivots,
)
from vigilake.llm.shingle_counts import compute_document_frequencies, lookup_frequencies
from vigilake.llm.text import hash_ngrams, hash_words
from vigilake.llm.workers import SLICE_BYTES, ship_package
from vigilake.operators.skew import salt, get_shuffle_partitions, with_group_totals
from vigilake.sources.scratch import keeping_last, materialize

# The suffix filter hashes shingles into 64 bins per column and stores one parity bit per bin.
_PARITY_COLUMNS = [f"parity_{i}" for i in range(4)]


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their sets of `width`-word shingles is at least `threshold`.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A text with fewer than `width` words
    yields a single shingle of all its words, and a text without words yields none.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word at least, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so that pairs exactly at it are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def shingle_sets(self, texts: pa.Table) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each `text`."""
        sets = []
        for text in texts["text"].cast(pa.binary()):
            words = hash_words(text.as_py().lower())
            shingles = np.sort(hash_ngrams(words, min(self.width, len(words)) or 1))
            sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
        return sets

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Return each set's prefix length: the maximum number of its shingles a similar set can lack, plus one."""
        num, denom = self.ratio
        return np.minimum(sizes * (denom - num) // denom + 1, sizes)

    def may_link(self, left: Column, right: Column) -> Column:
        """Apply the length, positional and suffix filters to two sets joined on a shingle.

        The filters assume this is the first shared shingle. A similar pair may fail them on a later one, but never
        on the first.
        """
        num, denom = self.ratio
        total_size = left["size"] + right["size"]
        length_filter = (
            least(left["size"], right["size"]) * denom
            >= greatest(left["size"], right["size"]) * num
        )
        max_overlap = least(
            left["size"] - left["position"], right["size"] - right["position"]
        )
        positional_filter = max_overlap * (denom + num) >= total_size * num
        # Each differing parity bit means that the two suffixes differ in at least one shingle of that bin.
        suffix_distance = sum(
            bit_count(left[name].bitwiseXOR(right[name])) for name in _PARITY_COLUMNS
        )
        suffix_filter = (left["position"] + right["position"] + suffix_distance) * (
            denom + num
        ) <= total_size * (denom - num)
        return length_filter & positional_filter & suffix_filter

    def verify(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the node pairs (`a`, `b`) that meet the threshold, with the sizes `n_shared` and `n_union`."""
        num, denom = self.ratio
        candidate_sets = build_paired_node_lookup(pairs).join(
            sets.filter(all_not_null("shingles")).select("node", "shingles"), "semi"
        )
        joined = join_node_attributes(pairs, candidate_sets)
        overlaps = joined.withColumn(
            "n_shared",
            evaluate_once(size(array_intersect("of_a", "of_b")).cast("long")),
        )
        union_size = (size("of_a") - col("n_shared") + size("of_b")).alias("n_union")
        return overlaps.select("a", "b", "n_shared", union_size).filter(
            col("n_shared") * denom >= col("n_union") * num
        )


def _rank_document_shingles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each `document` with its set's `digest`, `size`, `unshared` count and `shingles`, rarest first.

    Most prefixes contain only shingles unique to their document. Such a set cannot match any other, so its
    `shingles` are null. They are also null for all but one of the identical sets within a batch.
    """
    ship_package(docs.sparkSession)
    text_bytes = docs.agg(
        zero_if_null(F.sum(zero_if_null(octet_length("text")) + 64))
    ).first()[0]
    num_batches = max(
        math.ceil(text_bytes / SLICE_BYTES),
        min(get_shuffle_partitions(docs), 1 + text_bytes // 2**18),
    )
    keyed = docs.select(document_key().alias("document"), sanitize_text().alias("text"))
    texts = keyed.withColumn("batch", salt("document", buckets=num_batches))

    def rank_batch(batch: pa.Table, doc_frequencies: pa.Table) -> pa.Table:
        sets = similarity.shingle_sets(batch)
        frequencies = lookup_frequencies(sets, doc_frequencies)
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        unshared = np.array(
            [np.count_nonzero(counts == 1) for counts in frequencies], np.int64
        )
        digests = [xxh3_128_digest(shingles) for shingles in sets]
        ranked = [None] * len(sets)
        for row in {
            digests[row]: row
            for row in np.flatnonzero(unshared < similarity.prefix_lengths(sizes))
        }.values():
            ranked[row] = sets[row][np.argsort(frequencies[row], kind="stable")].view(
                np.int64
            )
        columns = [batch["document"], pa.array(digests, pa.binary()), sizes, unshared]
        names = ["document", "digest", "size", "unshared", "shingles"]
        return pa.table([*columns, pa.array(ranked, pa.list_(pa.int64()))], names)

    doc_frequencies = compute_document_frequencies(
        texts, similarity.shingle_sets, ranges=num_batches
    )
    result_fields = StructType.fromDDL(
        "digest binary, size bigint, unshared bigint, shingles array<bigint>"
    )
    schema = StructType([texts.schema["document"], *result_fields])
    return materialize(
        texts.groupBy("batch")
        .cogroup(doc_frequencies.groupBy("batch"))
        .applyInArrow(rank_batch, schema)
    )


def _distinct_sets(ranked: DataFrame) -> DataFrame:
    """Return one `node` per distinct non-empty shingle set, with the `first` document that has that set."""
    sets = ranked.filter("size > 0").groupBy("digest", "size", "unshared")
    deduplicated = sets.agg(
        F.min("document").alias("first"),
        first("shingles", ignorenulls=True).alias("shingles"),
    )
    return materialize(deduplicated.withColumn("node", monotonically_increasing_id()))


def _prefix_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build a posting for each shared shingle of each prefix, with the fields that the filters need.

    Members sort by position. A bucket's pivot is therefore the set with the fewest rarer shingles, which in a group
    of near-duplicates is the one closest to the original.
    """
    names = ["bucket", "position", "node", "size", *_PARITY_COLUMNS]

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = similarity.prefix_lengths(batch["size"].to_numpy())
            postings = []
            for node, start, end, ranked in zip(
                batch["node"], batch["unshared"].to_numpy(), ends, batch["shingles"]
            ):
                shingles = ranked.values.to_numpy()
                bit_flips = np.zeros((len(_PARITY_COLUMNS), len(shingles)), np.int64)
                bit_flips[
                    (shingles >> 6) % len(_PARITY_COLUMNS), np.arange(len(shingles))
                ] = 1 << (shingles & 63)
                running_parity = np.bitwise_xor.accumulate(bit_flips, axis=1)
                fields = np.broadcast_arrays(
                    shingles[start:end],
                    np.arange(start, end),
                    node.as_py(),
                    len(shingles),
                )
                postings.append(
                    np.vstack(
                        [*fields, running_parity[:, start:end] ^ running_parity[:, -1:]]
                    )
                )
            yield pa.record_batch(list(np.hstack(postings)), names)

    candidates = sets.filter(all_not_null("shingles")).select(
        "node", "size", "unshared", "shingles"
    )
    postings = materialize(
        candidates.mapInArrow(
            build_postings, ", ".join(f"{name} bigint" for name in names)
        )
    )
    return postings.select("bucket", struct(*names[1:]).alias("member"))


def _document_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each `document` with `n_shingles` and the `first` document of its connected component."""
    with materialization_settings(docs.sparkSession), keeping_last():
        ranked = _rank_document_shingles(docs, similarity)
        sets = _distinct_sets(ranked)
        verify = partial(similarity.verify, sets=sets)
        components = linked_groups(
            _prefix_postings(sets, similarity), similarity.may_link, verify
        )
        with_component = sets.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        with_leader = with_group_totals(
            with_component, ["component"], ["digest"], F.min("first").alias("leader")
        )
        members = ranked.join(with_leader.select("digest", "leader"), "digest", "left")
        first_doc = coalesce("leader", "document").alias("first")
        return materialize(
            members.select("document", col("size").alias("n_shingles"), first_doc)
        )


def with_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the minimum `doc_id` in the row's connected component.

    Null texts and texts without words never match; long texts are compared in full. Duplicate rows are all kept
    and get the same values. Rows that share only an ID are separate documents. Rows with a null ID are matched
    normally, and `component_id` is null only if all IDs in the component are. Empty input gives empty output.
    """
    components = _document_components(
        deduplicate_documents(docs.select("doc_id", "text")), similarity
    )
    return join_document_results(
        docs,
        components.select(
            "document", "n_shingles", col("first.doc_id").alias("component_id")
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per connected component, the one with the minimum `doc_id`. See `with_components`."""
    docs, is_first_col = deduplicate_documents(docs), unique_column_name(
        docs, "_is_first"
    )
    flags = _document_components(docs, similarity).select(
        "document", expr("document = first").alias(is_first_col)
    )
    return (
        join_document_results(docs, flags).filter(col(is_first_col)).drop(is_first_col)
    )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all similar pairs as `doc_id`, `other_id` (never less than `doc_id`), `n_shared` and `n_union`.

    Documents with identical sets are each paired with the first of them, which represents them in all other pairs.
    The number of pairs is quadratic in the size of a near-duplicate cluster; `with_components` finds the clusters
    without enumerating their pairs.
    """
    with materialization_settings(docs.sparkSession):
        ranked = _rank_document_shingles(
            deduplicate_documents(docs.select("doc_id", "text")), similarity
        )
        sets = _distinct_sets(ranked)
        postings = with_pivots(_prefix_postings(sets, similarity)).withColumn(
            "component", col("member.node")
        )
        candidate_pairs = materialize(
            find_cross_component_pairs(postings, postings, similarity.may_link)
        )
    verified_pairs = similarity.verify(candidate_pairs, sets)
    doc_pairs = join_node_attributes(verified_pairs, sets.select("node", "first"))
    near_pairs = doc_pairs.select(
        least("of_a", "of_b")["doc_id"],
        greatest("of_a", "of_b")["doc_id"],
        "n_shared",
        "n_union",
    )
    duplicates = ranked.join(sets.select("digest", "first"), "digest").filter(
        "document != first"
    )
    exact_pairs = duplicates.select("first.doc_id", "document.doc_id", "size", "size")
    return near_pairs.toDF("doc_id", "other_id", "n_shared", "n_union").union(
        exact_pairs
    )
