"""Language identification with one Bloom filter of character n-grams per language.

The filters are bit-sliced: they share their slots and hash functions, and each slot holds one bit per language.
The AND of an n-gram's slots is therefore the bitmask of all languages that contain it. A text is assigned the
language whose bit is set most often, after correcting for each filter's false positive rate.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    expr,
    get,
    lit,
    percentile_approx,
    shiftright,
)

from vigilake.functions.columns import all_not_null, integer_divide
from vigilake.llm.frames import (
    materialization_settings,
    deterministic_uniform,
    sanitize_text,
    with_struct_fields,
)
from vigilake.llm.text import LETTER, character_kinds, code_points
from vigilake.llm.workers import apply_text_udf, ship_package, rebatch_by_text_size
from vigilake.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_MAX_NGRAM_SIZE = 4

# Odd multipliers: one for the rolling n-gram hash, and one for each Bloom filter probe.
_ROLLING_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PROBES = (0x27D4EB2F, 0x165667B1)

# Exclude an n-gram from a language if it is this many times as frequent in another, as with quoted foreign text.
_DOMINANCE_RATIO = 5

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def ngram_hashes(text: str) -> np.ndarray:
    """Return 32-bit hashes of the lowercased text's character 2- to 4-grams. Runs of non-letters become one space."""
    points = code_points(f" {text.lower()} ")
    is_letter = character_kinds().take(points) >= LETTER
    keep_mask = np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
    characters = (points * is_letter)[keep_mask] + np.uint32(1)
    ngrams = [characters]
    for length in range(1, _MAX_NGRAM_SIZE):
        ngrams.append(ngrams[-1][:-1] * _ROLLING_HASH_MULTIPLIER + characters[length:])
    return np.concatenate(ngrams[1:])


def popcounts(masks: np.ndarray) -> np.ndarray:
    """Count how often each bit position is set in `masks`, which has one row per byte of the bitmask."""
    return np.concatenate(
        [np.bincount(row, minlength=256) @ _BYTE_TO_BITS for row in masks]
    )


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for `languages`, most frequent first. Language n uses bit n % 8 of row n // 8 in `slots`."""

    languages: Sequence[str]
    slots: np.ndarray

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        return (
            popcounts(self.slots)[: len(self.languages)] / self.slots.shape[1]
        ) ** len(_PROBES)

    def coverage(self, ngrams: np.ndarray) -> np.ndarray:
        """Estimate the fraction of `ngrams` that each language contains, corrected for false positives."""
        unused_bits = 33 - self.slots.shape[1].bit_length()
        masks = reduce(
            and_,
            (
                self.slots.take(ngrams * np.uint32(probe) >> unused_bits, axis=1)
                for probe in _PROBES
            ),
        )
        hit_rates = popcounts(masks)[: len(self.languages)] / len(ngrams)
        fp_rates = self.false_positive_rates
        return np.maximum(hit_rates - fp_rates, 0) / np.maximum(1 - fp_rates, 1e-9)

    def identify(self, text: str) -> tuple[str, float]:
        if not (self.languages and len(ngrams := ngram_hashes(text))):
            return UNDETERMINED, 0.0
        coverage = self.coverage(ngrams)
        return self.languages[coverage.argmax()], float(coverage.max())


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, 2**20):
        hashes_by_language = defaultdict(list)
        for language, text in zip(
            batch["language"].to_pylist(), batch["text"].to_pylist()
        ):
            hashes_by_language[language].append(ngram_hashes(text))
        for language, hash_arrays in hashes_by_language.items():
            ngrams, counts = np.unique(np.concatenate(hash_arrays), return_counts=True)
            columns = [
                np.full(len(ngrams), language, np.int32),
                ngrams.astype(np.int64),
                counts,
            ]
            yield pa.record_batch(columns, ["language", "gram", "uses"])


def _build_filter_slots(sample: DataFrame, slot_bits: int) -> DataFrame:
    """Compute the filters' non-zero bytes (`row`, `slot`, `mask`) from texts labelled with a `language` index."""
    partial_counts = sample.mapInArrow(
        _count_ngrams, "language int, gram bigint, uses bigint"
    )
    ngram_counts = materialize(
        partial_counts.groupBy("language", "gram").agg(F.sum("uses").alias("uses"))
    )
    totals = ngram_counts.groupBy("language").agg(F.sum("uses").alias("total"))
    frequency = col("uses") / col("total")
    is_typical = frequency * _DOMINANCE_RATIO > F.max(frequency).over(
        Window.partitionBy("gram")
    )
    typical_ngrams = (
        ngram_counts.join(broadcast(totals), "language")
        .withColumn("typical", is_typical)
        .filter("typical")
    )

    def hash_to_slot(probe: int) -> Column:
        return shiftright(col("gram") * probe % 2**32, 32 - slot_bits).cast("int")

    language_slots = typical_ngrams.select(
        "language", explode(array(*map(hash_to_slot, _PROBES))).alias("slot")
    )
    row = integer_divide(col("language"), 8).cast("byte")
    bit = expr("shiftleft(1, language % 8)")
    return language_slots.groupBy(row.alias("row"), "slot").agg(
        bit_or(bit).cast("short").alias("mask")
    )


def fit_language_filters(
    docs: DataFrame, docs_per_language: int = 5000, slot_bits: int = 20
) -> LanguageFilters:
    """Fit the filters on `text` and `lang`, ignoring rows where either is null or `lang` is `und`.

    Only the filters are collected to the driver. Raises `ValueError` for more than `MAX_LANGUAGES` distinct labels.

    Args:
        docs_per_language: Languages with more documents are downsampled to about this many, using a hash of the
            text. Duplicate texts count once.
        slot_bits: Each language's filter has 2 ** slot_bits bits.
    """
    labelled = docs.filter(all_not_null("text") & (col("lang") != UNDETERMINED))
    doc_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} different values")
    languages = [name for name, _ in doc_counts]
    slots = np.zeros((-(-len(doc_counts) // 8), 2**slot_bits), np.uint8)
    if languages:
        ship_package(docs.sparkSession)
        lang_index = array_position(lit(languages), col("lang")).cast("int") - 1
        is_sampled = deterministic_uniform("text") < get(
            lit([docs_per_language / count for _, count in doc_counts]), lang_index
        )
        sample = (
            labelled.filter(is_sampled)
            .select(lang_index.alias("language"), sanitize_text().alias("text"))
            .distinct()
        )
        with materialization_settings(docs.sparkSession):
            nonzero_slots = _build_filter_slots(sample, slot_bits).toArrow()
        slots[nonzero_slots["row"].to_numpy(), nonzero_slots["slot"].to_numpy()] = (
            nonzero_slots["mask"].to_numpy()
        )
    return LanguageFilters(languages, slots)


def held_out_scores(docs: DataFrame) -> dict[str, float]:
    """Return each language's median score over the correctly classified texts of a 20% holdout set.

    A language is omitted if it has too few documents for any to be both held out and correctly classified.
    """
    labelled = docs.select("text", "lang").filter(col("lang") != UNDETERMINED)
    is_held_out = deterministic_uniform(lit("held out"), "text") < 0.2
    scored = identify_languages(
        labelled.filter(is_held_out),
        fit_language_filters(labelled.filter(~is_held_out)),
    )
    return dict(
        scored.filter("lang_pred = lang")
        .groupBy("lang")
        .agg(percentile_approx("score", 0.5))
        .collect()
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred` and `score`, the fraction of the full text's n-grams that the predicted language contains.

    Null texts and texts without letters get `und` with score 0, as do all texts if no language was fitted. Ties,
    including at zero coverage, are broken by most training documents, then by language name. Duplicate rows are
    kept, and empty input gives empty output.
    """
    predictions = apply_text_udf(
        docs.sparkSession,
        filters.identify,
        "lang_pred string, score double",
        sanitize_text(),
    )
    return with_struct_fields(docs, predictions)
