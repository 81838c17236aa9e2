"""Fuzzy line deduplication across a corpus, using only Spark's built-in functions.

Each line is normalized to its lowercase words without punctuation, and each distinct normalized line is a *node*.
An edit changes only the word n-grams that it overlaps, so with n-grams sorted by ascending frequency, two similar
lines must share one of their first few, as in Xiao et al., "Ed-Join" (2008). Joining lines on these prefixes misses
no similar pair, and the candidate pairs are verified by word-level edit distance. Near-duplicates share most of
their n-grams, so n-grams that occur in the same lines are merged into one bucket, where those lines are paired once.
"""

import math
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_join,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_union,
    bit_count,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    desc,
    desc_nulls_first,
    explode,
    first,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    levenshtein,
    lit,
    log,
    lower,
    lpad,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from vigilake.functions.columns import evaluate_once, zero_if_null, integer_divide
from vigilake.llm.frames import (
    document_key,
    materialization_settings,
    join_document_results,
    deduplicate_documents,
)
from vigilake.llm.linking import (
    linked_groups,
    build_paired_node_lookup,
    join_node_attributes,
    with_pivots,
)
from vigilake.operators.frames import union_all
from vigilake.operators.skew import get_shuffle_partitions
from vigilake.session import preferring
from vigilake.sources.scratch import keeping_last, materialize

# Word separators: non-alphanumeric Latin-1 characters, and the Unicode blocks from general through CJK punctuation.
# `split` recompiles its regex for every line, so the character class is kept as short as possible.
SEPARATORS = (
    "".join(re.escape(chr(code)) for code in range(256) if not chr(code).isalnum())
    + r"\u2000-\u303F"
)

# N-grams are counted one hash range at a time, so that only a fraction of them is in shuffle files at once.
_NGRAM_RANGES = 2

# Nearly all n-grams occur once and do not justify a row and a group each. Shuffle them in arrays of about this size.
_OCCURRENCES_PER_SHARD = 16_384

# A line's `size` is its quantized log length. These set the steps per log unit and the bit width.
_SIZE_STEPS = 16
_SIZE_BITS = 8

# N-grams with more occurrences than this, as in boilerplate, are hot keys. Their lines join on single words instead.
_HOT_NGRAM_THRESHOLD = 200

# The most frequent n-grams in a sample are treated as hot without a full count. Any other has under 0.1% of occurrences.
_SAMPLE_FRACTION = 0.01
_MAX_FREQUENT_NGRAMS = 1000

# Sentinel bucket for all hot n-grams. Hashes of n-grams and of their node lists are never negative.
_HOT_BUCKET = -1

# Words are hashed to the bits of this many longs. A bit is set if an odd number of a line's words hash to it.
_NUM_PARITIES = 8

_MAX_NGRAM_SIZE = 4
_WORDS_PER_CHUNK = 256

# Most joins match all lines against a small subset. If its partitions fit this limit, a hash join avoids the sort.
_HASH_JOIN_SETTINGS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}

# Sort-based aggregation can spill and handles one shard at a time; hash aggregation would hold many on the heap.
_SORT_AGGREGATE_SETTINGS = {"spark.sql.execution.useObjectHashAggregateExec": "false"}


def _padded_words(line: Column, separators: str) -> Column:
    """Split a line into lowercase words with an empty string at each end. Removing those would copy every word."""
    return split(concat(lit(" "), lower(line), lit(" ")), f"[{separators}]+")


def _hash_to_char(word_hash: Column) -> Column:
    """Map a hash to one of 51,000 UTF-16 character codes. The mapping is monotonically non-decreasing."""
    return integer_divide(word_hash, 2**63 // 25_500) + 0x7400


def _encode_words(words: Column) -> Column:
    """Encode each word by applying `_hash_to_char` to its hash. Collisions can only make lines more similar."""
    return unhex(
        array_join(
            transform(words, lambda word: F.hex(_hash_to_char(xxhash64(word)))), ""
        )
    )


def _colliding_hashes(vocabulary: Column) -> Column:
    """Given sorted, distinct word hashes, return those that map to the same character as an earlier one."""
    return F.filter(
        vocabulary,
        lambda word, i: _hash_to_char(word) == _hash_to_char(get(vocabulary, i - 1)),
    )


def _encode_without_collisions(word_hashes: Column, collisions: Column) -> Column:
    """Encode each word hash as a unique character, so that `levenshtein` counts word-level edits."""

    def encode_word(word_hash: Column) -> Column:
        fallback_code = when(
            array_contains(collisions, word_hash),
            array_position(collisions, word_hash) + 0x10000,
        )
        return lpad(F.hex(fallback_code.otherwise(_hash_to_char(word_hash))), 8, "0")

    return decode(unhex(array_join(transform(word_hashes, encode_word), "")), "UTF-32")


def _line_signatures(docs: DataFrame, separators: str) -> DataFrame:
    """Return each line's location (`place`), `length` in words, word `codes` and a two-part digest of its words."""
    keyed = docs.select(evaluate_once(document_key()).alias("document"), "text")
    lines = keyed.select(
        "document", posexplode(split("text", "\n")).alias("line_number", "line")
    )
    return lines.withColumn(
        "words", evaluate_once(_padded_words(col("line"), separators))
    ).select(
        struct("document", "line_number").alias("place"),
        xxhash64("words").alias("digest_low"),
        xxhash64(lit(1), "words").alias("digest_high"),
        (F.size("words") - 2).alias("length"),
        substring(_encode_words(col("words")), 3, 2 * (F.size("words") - 2)).alias(
            "codes"
        ),
    )


def within_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Check whether two strings are at most `max_edits` edits apart.

    The full check costs O(length * `max_edits`), so a cheaper check accepts most pairs first: either a very small
    limit or, for long strings, the sum of the distances between corresponding chunks, which is an upper bound.
    """
    num_chunks = integer_divide(F.length(left), _WORDS_PER_CHUNK) + 1

    def get_chunk(text: Column, index: Column) -> Column:
        start, end = (
            integer_divide(F.length(text) * boundary, num_chunks).cast("int")
            for boundary in (index, index + 1)
        )
        return substr(text, start + 1, end - start)

    def add_chunk_distance(total: Column, index: Column) -> Column:
        return total + levenshtein(get_chunk(left, index), get_chunk(right, index))

    def is_within(limit: Column) -> Column:
        return call_function("levenshtein", left, right, limit) >= 0

    chunks_within_limit = (
        aggregate(sequence(lit(0), num_chunks - 1), lit(0), add_chunk_distance)
        <= max_edits
    )
    return when(num_chunks > 8, chunks_within_limit).otherwise(
        is_within(least(max_edits, (4 * num_chunks).cast("int")))
    ) | is_within(max_edits)


def _max_edit_distance(length: Column, min_similarity: float) -> Column:
    return floor(length * (1 - min_similarity) + 1e-9).cast("int")


def _ngram_count(width: int) -> Column:
    """Return a line's n-gram count, which always exceeds the number that the allowed edits can change."""
    return col("length") + int(width > 1)


def _explode_ngrams(distinct_lines: DataFrame, width: int) -> DataFrame:
    """Return one row per n-gram occurrence, with the `gram` and its line's `size` and `node`.

    Lines are padded at both ends, but only up to their `_ngram_count`. More padding would add n-grams of just the
    first or last word, which nearly every line shares with unrelated lines.

    N-grams are stored as hashes. Collisions only add candidate pairs.
    """
    codes = concat(
        lit(bytes(2 * (width // 2))), "codes", lit(bytes(2 * (width - width // 2)))
    )
    size = least(floor(_SIZE_STEPS * log("length")), lit(2**_SIZE_BITS - 1))
    padded = distinct_lines.select(
        "node", "length", evaluate_once(codes).alias("codes")
    ).withColumn("size", evaluate_once(size))
    offsets = padded.withColumn(
        "start", explode(sequence(lit(1), 2 * _ngram_count(width), lit(2)))
    )
    ngram_hash = xxhash64(substring("codes", col("start"), 2 * width))
    return offsets.select(
        shiftrightunsigned(ngram_hash, 1).alias("gram"), "size", "node"
    )


def _filter_by_size_gap(
    occurrences: DataFrame,
    is_frequent: Column,
    num_shards: int,
    node_bits: int,
    size_gap: int,
) -> DataFrame:
    """Keep occurrences of a `gram` whose `size` is within `size_gap` of another's, partitioned by shard (`lot`).

    N-gram, size and node are packed into one long, so the closest occurrence is adjacent in a sorted shard.
    All occurrences of frequent n-grams are kept, with `gram` set to -1 - `node` to avoid skew.
    """
    ngram = col("gram")
    node = col("node")
    occurrence = col("use")
    low_bits = _SIZE_BITS + node_bits
    packed = ngram.bitwiseAND(-(2**low_bits)) + shiftleft("size", node_bits) + node
    encoded = occurrences.withColumn(
        "use", when(is_frequent, -1 - node).otherwise(packed)
    )
    sharded = encoded.select(
        (when(occurrence < 0, node).otherwise(ngram) % num_shards).alias("lot"), "use"
    )
    sorted_shards = sharded.groupBy("lot").agg(
        sort_array(collect_list("use")).alias("uses")
    )

    def is_within_gap(offset: int) -> Column:
        neighbour = get("uses", col("at") + offset)
        return (
            F.abs(shiftright(neighbour, node_bits) - shiftright(occurrence, node_bits))
            <= size_gap
        )

    filtered = sorted_shards.select("*", posexplode("uses").alias("at", "use")).filter(
        (occurrence < 0) | is_within_gap(-1) | is_within_gap(1)
    )
    return filtered.select(
        "lot",
        when(occurrence < 0, occurrence)
        .otherwise(shiftright(occurrence, low_bits))
        .alias("gram"),
        when(occurrence < 0, -1 - occurrence)
        .otherwise(occurrence.bitwiseAND(2**node_bits - 1))
        .alias("node"),
    )


def _shared_ngrams(
    distinct_lines: DataFrame, width: int, size_gap: int = 2**_SIZE_BITS
) -> DataFrame:
    """Return sorted posting lists (`nodes`, one entry per occurrence) and the number of `grams` with each list.

    Excludes n-grams unique to one line, and occurrences whose size is not within `size_gap` of another's. Hot
    n-grams (`crowded`) may be listed separately for each line.
    """
    by_ngram = _explode_ngrams(
        distinct_lines.sample(_SAMPLE_FRACTION, seed=0), width
    ).groupBy("gram")
    sample_counts = by_ngram.agg(
        count("*").alias("count"), (F.min("node") < F.max("node")).alias("shared")
    ).filter("shared")
    frequent = sample_counts.filter(
        col("count") >= 10 * _HOT_NGRAM_THRESHOLD * _SAMPLE_FRACTION
    ).orderBy(desc("count"))
    is_frequent = col("gram").isin(
        [row["gram"] for row in frequent.take(_MAX_FREQUENT_NGRAMS)]
    )
    total_ngrams, max_node = distinct_lines.agg(
        zero_if_null(F.sum(_ngram_count(width))), zero_if_null(F.max("node"))
    ).first()
    num_shards = _NGRAM_RANGES * max(
        total_ngrams // (_NGRAM_RANGES * _OCCURRENCES_PER_SHARD),
        8 * get_shuffle_partitions(distinct_lines),
    )

    def aggregate_hash_range(range_index: int) -> DataFrame:
        ngrams = _explode_ngrams(distinct_lines, width).filter(
            col("gram") % _NGRAM_RANGES == range_index
        )
        filtered = _filter_by_size_gap(
            ngrams, is_frequent, num_shards, (max_node + 1).bit_length(), size_gap
        )
        posting_lists = filtered.groupBy("gram", "lot").agg(
            collect_list("node").alias("nodes")
        )
        shared = posting_lists.filter(
            (col("gram") < 0) | (array_min("nodes") < array_max("nodes"))
        )
        is_hot = (col("gram") < 0) | (F.size("nodes") > _HOT_NGRAM_THRESHOLD)
        by_posting_list = shared.groupBy(
            sort_array("nodes").alias("nodes"), is_hot.alias("crowded")
        )
        return materialize(by_posting_list.agg(count("*").alias("grams")))

    with preferring(distinct_lines.sparkSession, _SORT_AGGREGATE_SETTINGS):
        return union_all(
            [aggregate_hash_range(range_index) for range_index in range(_NGRAM_RANGES)]
        )


def _prefix_filter(postings: DataFrame, width: int, min_similarity: float) -> DataFrame:
    """Keep each line's prefix: the shared buckets that could be the rarest one it shares with a similar line.

    Buckets are ranked by `members`. `grams` counts a line's n-grams in a bucket, and `position` its rarer n-grams.
    """
    frequency_window = Window.partitionBy("node").orderBy(
        desc_nulls_first("members"), "bucket"
    )
    running_total = F.sum("grams").over(
        frequency_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = postings.withColumn(
        "position", (_ngram_count(width) - running_total).cast("int")
    )
    prefixes = ranked.filter(
        col("position") <= _max_edit_distance(width * col("length"), min_similarity)
    )
    return prefixes.select(
        "bucket", "members", "position", "length", "node", lit(width).alias("width")
    )


def _with_novelty_score(prefixes: DataFrame) -> DataFrame:
    """Add a `novelty` score that is lowest for the original among its near-duplicates and fragments.

    The score is the fraction of a line's n-grams that are unique to it or, in the hot bucket, that are not hot.
    Among lines with no unique n-grams, the one whose rarest n-gram is most frequent scores lowest.
    """
    node_window = Window.partitionBy("node")
    num_unique = F.min("position").over(node_window)
    min_frequency = F.min("members").over(node_window)
    novelty = when(col("bucket") == _HOT_BUCKET, col("position")).when(
        num_unique > 0, num_unique
    ) / col("length")
    return prefixes.withColumn(
        "novelty", coalesce(novelty, -min_frequency).cast("float")
    ).drop("members")


def _ngram_postings(distinct_lines: DataFrame, min_similarity: float) -> DataFrame:
    """Build n-gram postings in which any two similar lines share a bucket, possibly only the hot bucket."""
    # With a larger width, the allowed edits could change every n-gram.
    width = max(
        n for n in range(1, _MAX_NGRAM_SIZE + 1) if n * (1 - min_similarity) < 1
    )
    eligible_lines = distinct_lines.filter(
        _max_edit_distance(col("length") + 1, min_similarity) > 0
    )
    # The shorter of two similar lines is at least `min_similarity` times the length of the longer.
    size_gap = int(-_SIZE_STEPS * math.log(min_similarity) + 1e-6) + 1
    with keeping_last():
        buckets = _shared_ngrams(eligible_lines, width, size_gap).withColumns(
            {
                "bucket": when(col("crowded"), _HOT_BUCKET).otherwise(
                    shiftrightunsigned(xxhash64("nodes"), 1)
                ),
                "members": when(~col("crowded"), F.size("nodes")),
            }
        )
        occurrences = buckets.select(
            "bucket", "members", "grams", explode("nodes").alias("node")
        )
        # Most lines have more unique n-grams than the allowed edits could change, so prune them before ranking.
        totals = (
            occurrences.groupBy("node")
            .agg(F.sum("grams").alias("shared"))
            .join(eligible_lines, "node")
        )
        num_unique = _ngram_count(width) - col("shared")
        candidates = totals.filter(
            num_unique <= _max_edit_distance(width * col("length"), min_similarity)
        )
        candidate_occurrences = occurrences.join(
            materialize(candidates.select("node", "length")), "node"
        )
        postings = candidate_occurrences.groupBy(
            "node", "length", "bucket", "members"
        ).agg(F.sum("grams").alias("grams"))
        return materialize(
            _with_novelty_score(_prefix_filter(postings, width, min_similarity))
        )


def _word_postings(hashed_lines: DataFrame, min_similarity: float) -> DataFrame:
    """Build single-word postings in which any two similar lines from `_word_hashes` share a bucket.

    These buckets can be large, so each posting carries `parities` to prune most pairs during the join.
    """
    words = hashed_lines.withColumn("length", F.size("words")).withColumn(
        "bucket", explode("words")
    )
    word_counts = words.groupBy("node", "length", "bucket").agg(
        count("*").alias("grams")
    )
    bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod("bucket", 64).cast("int")
    )
    parity_index = pmod(shiftright("bucket", 6), _NUM_PARITIES)
    parities = array(
        [
            bit_xor(when(parity_index == i, bit).otherwise(0))
            for i in range(_NUM_PARITIES)
        ]
    ).alias("parities")
    with keeping_last():
        shared = with_pivots(
            word_counts.select(
                "bucket", struct("node", "length", "grams").alias("member")
            )
        )
        prefixes = _prefix_filter(
            shared.select("bucket", "members", "member.*"), 1, min_similarity
        )
        return materialize(
            prefixes.drop("members").join(
                words.groupBy("node", "novelty").agg(parities), "node"
            )
        )


def _word_hashes(
    docs: DataFrame, distinct_lines: DataFrame, separators: str
) -> DataFrame:
    """Return each `node` of `distinct_lines` with 64-bit hashes of its words, read from its first occurrence."""
    locations = distinct_lines.groupBy("first.document").agg(
        collect_list(struct("node", "first.line_number")).alias("at")
    )
    source_docs = docs.select(
        evaluate_once(document_key()).alias("document"), "text"
    ).join(locations, "document")
    exploded = source_docs.select(
        evaluate_once(split("text", "\n")).alias("lines"), "at"
    ).select("lines", inline("at"))
    words = array_remove(_padded_words(get("lines", "line_number"), separators), "")
    return exploded.select(
        "node", transform(words, lambda word: xxhash64(word)).alias("words")
    )


def _find_similar_groups(
    docs: DataFrame, distinct_lines: DataFrame, min_similarity: float, separators: str
) -> DataFrame:
    """Return each `node` of `distinct_lines` that is similar to another, with its connected `component`."""
    postings = _ngram_postings(distinct_lines, min_similarity).withColumn(
        "parities", lit(None).cast("array<bigint>")
    )
    candidates = materialize(
        distinct_lines.join(postings.select("node").distinct(), "node", "semi")
    )
    encoded_lines = candidates.select("node", decode("codes", "UTF-16BE"))
    hashed_lines = materialize(_word_hashes(docs, candidates, separators))
    is_hot = col("bucket") == _HOT_BUCKET
    if not postings.filter(is_hot).isEmpty():
        hot_lines = materialize(
            hashed_lines.join(postings.filter(is_hot).select("node", "novelty"), "node")
        )
        postings = postings.filter(~is_hot).unionByName(
            _word_postings(hot_lines, min_similarity)
        )

    def is_candidate_pair(left: Column, right: Column) -> Column:
        """Apply the length, positional and parity filters.

        A similar pair may fail them on a later n-gram, but never on its rarest shared one.
        """
        max_length = greatest(left["length"], right["length"])
        max_edits = _max_edit_distance(max_length, min_similarity)
        max_overlap = least(
            left["length"] - left["position"], right["length"] - right["position"]
        )
        length_diff = F.abs(left["length"] - right["length"])
        # A substitution flips at most two parity bits, and each word of the length difference only one.
        flipped_bits = sum(
            bit_count(left["parities"][i].bitwiseXOR(right["parities"][i]))
            for i in range(_NUM_PARITIES)
        )
        return (
            (length_diff <= max_edits)
            & (max_length - max_overlap <= left["width"] * max_edits)
            & (zero_if_null(flipped_bits) + length_diff <= 2 * max_edits)
        )

    def are_similar(left: Column, right: Column) -> Column:
        return within_edit_distance(
            left,
            right,
            _max_edit_distance(
                greatest(F.length(left), F.length(right)), min_similarity
            ),
        )

    def verify(pairs: DataFrame) -> DataFrame:
        """Compare pairs on their 16-bit word codes, then recheck matches in which two different words share a code."""
        pair_columns = ("of_a", "of_b")
        node_lookup = build_paired_node_lookup(pairs)
        likely_pairs = join_node_attributes(
            pairs, node_lookup.join(encoded_lines, "semi")
        ).filter(are_similar(*map(col, pair_columns)))
        reencoded = struct(
            *[
                _encode_without_collisions(col(name), col("clashing")).alias(name)
                for name in pair_columns
            ]
        )
        return (
            join_node_attributes(
                likely_pairs.select("a", "b"), node_lookup.join(hashed_lines, "semi")
            )
            .withColumn(
                "vocabulary", evaluate_once(sort_array(array_union(*pair_columns)))
            )
            .withColumn("clashing", evaluate_once(_colliding_hashes(col("vocabulary"))))
            .withColumn(
                "spelled", evaluate_once(when(F.size("clashing") > 0, reencoded))
            )
            .filter(
                isnull("spelled")
                | are_similar(col("spelled.of_a"), col("spelled.of_b"))
            )
            .select("a", "b")
        )

    # Members sort by novelty, so near-duplicates get the same pivot in every bucket: the line closest to the original.
    member = struct("novelty", "position", "length", "node", "width", "parities").alias(
        "member"
    )
    return linked_groups(postings.select("bucket", member), is_candidate_pair, verify)


def _assign_node_ids(rows: DataFrame) -> DataFrame:
    """Add a compact, unique `node` ID to each row. The rows are materialized to keep the IDs stable."""
    partition_id = spark_partition_id()
    row_index = monotonically_increasing_id() % 2**33
    materialized = materialize(
        rows.withColumns({"task": partition_id, "row": row_index})
    )
    num_partitions = materialized.agg(zero_if_null(F.max("task"))).first()[0] + 1
    return materialized.withColumn(
        "node", col("row") * num_partitions + col("task")
    ).drop("task", "row")


def repeated_lines(
    docs: DataFrame, min_similarity: float, separators: str
) -> DataFrame:
    """Return the location (`place`) of every line that is not the first in its group of similar lines."""
    key_columns = ["digest_low", "digest_high", "length"]
    lines = materialize(_line_signatures(docs, separators).filter("length > 0"))
    line_counts = lines.groupBy(*key_columns).agg(
        F.min("place").alias("first"),
        count("*").alias("occurrences"),
        first("codes").alias("codes"),
    )
    distinct_lines = _assign_node_ids(line_counts)
    repeated = distinct_lines.filter("occurrences > 1").select(*key_columns, "first")
    exact_duplicates = materialize(
        lines.join(repeated, key_columns).filter("place != first").select("place"),
        in_place_of=lines,
    )

    components = _find_similar_groups(docs, distinct_lines, min_similarity, separators)
    members = materialize(
        distinct_lines.select("node", "first").join(components, "node")
    )
    representatives = members.groupBy("component").agg(
        min_by("node", "first").alias("node")
    )
    near_duplicates = members.join(representatives, "node", "anti").select(
        col("first").alias("place")
    )
    return exact_duplicates.union(near_duplicates)


def dedup_lines(
    docs: DataFrame, min_similarity: float = 0.8, *, ignore_digits: bool = False
) -> DataFrame:
    """Deduplicate similar lines, keeping each group's first occurrence in the document with the minimum `doc_id`.

    Rewrites `text` and adds `removed_lines`, the zero-based indices of the removed lines. Lines are split on `\\n`.
    Lines that are equal after normalization form a group, and groups merge transitively through every pair of
    similar lines, regardless of length.

    Lines without words are always kept. Null and empty texts are unchanged, and a text with all its lines removed
    becomes empty. Long texts and lines are compared in full. Rows with the same ID and text are deduplicated to one
    row. Null IDs sort last, and rows that share an ID are ordered by text hash. Empty input gives empty output.

    Args:
        min_similarity: The minimum value of 1 - edit distance / length of the longer line, both measured in words.
        ignore_digits: Treat 0 to 9 as punctuation, so that lines differing only in dates, counters or page numbers
            are equal after normalization, however short. Purely numeric lines then have no words and are kept.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("the least similarity must be above 0 and at most 1")
    separators = SEPARATORS + "0-9" if ignore_digits else SEPARATORS
    docs = deduplicate_documents(docs)
    with materialization_settings(docs.sparkSession), preferring(
        docs.sparkSession, _HASH_JOIN_SETTINGS
    ), keeping_last():
        duplicates = repeated_lines(
            docs.select("doc_id", "text"), min_similarity, separators
        )
        by_document = duplicates.groupBy("place.document")
        removals = materialize(
            by_document.agg(
                sort_array(collect_list("place.line_number")).alias("removed_lines")
            )
        )

    def drop_removed_lines(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), "removed_lines"
        )
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    # Binding the split result to a lambda argument splits the text once instead of once per line.
    deduplicated_text = transform(array(split("text", "\n")), drop_removed_lines)[0]
    text = when(isnull("removed_lines"), col("text")).otherwise(deduplicated_text)
    empty_array = array().cast("array<int>")
    return join_document_results(docs, removals).withColumns(
        {"text": text, "removed_lines": coalesce("removed_lines", empty_array)}
    )
