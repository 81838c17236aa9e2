"""Ready-made queries `(spark, data_dir)` that run the operators over a directory of `<name>.parquet` tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality), `pages` (page_id, url)
and `embeddings` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size

from vigilake.llm.frames import sanitize_text
from vigilake.llm.jaccard_join import SimilarityConfig, with_components
from vigilake.llm.language_id import fit_language_filters, identify_languages
from vigilake.llm.line_dedup import dedup_lines
from vigilake.llm.mixing import mix_sources, compute_sampling_rates
from vigilake.llm.packing import PackingConfig, pack_documents
from vigilake.llm.rule_cascade import (
    MAX_REPEAT_PERCENT,
    MIN_WORDS,
    apply_cascade,
    plan_cascade,
)
from vigilake.llm.rule_ensemble import fit_rule_ensemble, score_quality
from vigilake.llm.text import TextProfile
from vigilake.llm.token_counts import replace_matches, with_token_trees
from vigilake.llm.top_k import quantize, top_inner_products
from vigilake.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls
from vigilake.sources.datasets import location

SITE_RULES = (
    SiteRule(BLOCK, "net"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)

# Matches email addresses, and digit sequences long enough to be a phone number or an IP address.
CONTACT_PATTERN = r"(?<![\w.+-])(?:[\w.+-]++@[\w.-]+\w|\+?\d[\d .()-]{5,}\d)"
CONTACT_MASK = "[contact]"


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(location(data_dir, name))


def _in_fold(fold: int, folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % folds == fold


def rule_ensemble_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a rule ensemble trained on the labels of four of five folds."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, folds=5)
    labels = (
        _read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    scored = score_quality(docs, fit_rule_ensemble(docs, labels))
    predicted = (col("score") >= 0.3).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_rule_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it fails on those alone, and whether it passes all prose rules."""
    docs = _read_table(spark, data_dir, "documents")
    count_cols = TextProfile.COUNTS
    evaluated = apply_cascade(
        docs, plan_cascade(docs, report=count_cols), report=count_cols
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return evaluated.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept"
    )


def url_vocabulary_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, with the rule or terms that determined the result."""
    classified = classify_urls(_read_table(spark, data_dir, "pages"), SITE_RULES)
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_terms",
        "soft_terms",
        "soft_weight",
    )


def poisson_source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shuffled mixture the size of the corpus, weighting each source by the square root of its size."""
    docs = _read_table(spark, data_dir, "documents")
    return mix_sources(docs, compute_sampling_rates(docs, temperature=2.0))


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from every document."""
    deduplicated = dedup_lines(_read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "text",
        size("removed_lines").alias("n_removed_lines"),
        "removed_lines",
    )


def edit_aware_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens before and after masking contact details, and report how much was re-encoded."""
    counted = with_token_trees(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    unmasked = counted.withColumns(
        {"tokens_before": col("n_tokens"), "chars_before": length(sanitize_text())}
    )
    masked = replace_matches(unmasked, CONTACT_PATTERN, CONTACT_MASK).withColumnRenamed(
        "n_tokens", "tokens_after"
    )
    return masked.select(
        "doc_id",
        "chars_before",
        "tokens_before",
        "n_edits",
        "encoded_chars",
        "tokens_after",
    )


def order_preserving_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each segment with a checksum of its token ids."""
    segments = pack_documents(
        _read_table(spark, data_dir, "documents"),
        PackingConfig(capacity=1024, separator=0),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def bloom_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with Bloom filters fitted on three of four folds."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=4)
    predictions = identify_languages(docs, fit_language_filters(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def columnar_top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the top five others by inner product, with vectors quantized to steps of 1/256."""
    vectors = _read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster, using a Jaccard threshold of 0.9 on three-word shingles."""
    clustered = with_components(
        _read_table(spark, data_dir, "documents"),
        SimilarityConfig(width=3, threshold=0.9),
    )
    return clustered.select("doc_id", "n_shingles", "component_id")
