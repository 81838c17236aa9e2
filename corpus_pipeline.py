"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function `(spark, docs, sf_dir)` applied to the full output of the previous stage. All but the last
return the `documents` columns: doc_id, text, lang, source and n_chars. Every stage ignores extra columns regardless
of their names, processes long texts without truncation, and returns an empty result for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, map_from_arrays, size

from vigilake.llm.frames import materialization_settings
from vigilake.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from vigilake.llm.language_id import (
    UNDETERMINED,
    fit_language_filters,
    held_out_scores,
    identify_languages,
)
from vigilake.llm.line_dedup import dedup_lines
from vigilake.llm.mixing import mix_sources, compute_sampling_rates
from vigilake.llm.packing import PackingConfig, pack_documents
from vigilake.session import get_spark
from vigilake.sources.datasets import location
from vigilake.sources.files import Folder, write_files
from vigilake.sources.scratch import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.3

# A different language in the same script scores about 0.6 times as high as a language's own held-out texts.
MIN_RELATIVE_LANGUAGE_SCORE = 0.8


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language filters on the `lang` labels, keep documents in those languages, and fill in null labels.

    Texts that are null, contain no letters or match no language are dropped. If no row is labelled, all texts
    containing a letter are kept. Duplicate rows and nulls in other columns are preserved. Ties are resolved in
    favour of the more frequent language.

    If a label is missing or differs from the predicted language, the text must score nearly as well as that
    language's held-out texts, if any. This excludes unlabelled languages, even those sharing a known one's script.
    """
    filters = fit_language_filters(docs)
    if not filters.languages:
        return docs.select(*COLUMNS).filter(col("text").rlike(r"\p{L}"))
    predictions_df = identify_languages(docs.select(*COLUMNS), filters)
    recognised_df = predictions_df.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    )
    baseline_scores = held_out_scores(docs)
    min_scores = [
        MIN_RELATIVE_LANGUAGE_SCORE * baseline_scores.get(language, 0.0)
        for language in filters.languages
    ]
    meets_threshold = (
        col("score")
        >= map_from_arrays(lit(filters.languages), lit(min_scores))[col("lang_pred")]
    )
    filtered_df = recognised_df.filter(
        col("lang").eqNullSafe(col("lang_pred")) | meets_threshold
    )
    return filtered_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *COLUMNS
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and drop documents that become blank.

    Occurrences are ordered by document id, nulls last. Rows with the same id and text are deduplicated. Texts that
    were already null or blank are kept, and `n_chars` is recomputed.
    """
    deduped_df = dedup_lines(docs.select(*COLUMNS))
    filtered_df = deduped_df.filter(
        (size("removed_lines") == 0) | col("text").rlike(r"\S")
    )
    return filtered_df.withColumn("n_chars", length("text").cast("long")).select(
        *COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates.

    Null ids sort last, and a hash of the text breaks ties. Rows with the same id and text are deduplicated. Texts
    that are null or have no words belong to no cluster and are kept.
    """
    return drop_near_duplicates(
        docs.select(*COLUMNS), SimilarityConfig(width=5, threshold=0.8)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle the corpus so that each source's share is proportional to the square root of its size.

    A null source counts as its own source. Rows with nulls or empty texts are sampled like any other, and duplicate
    rows each get the same number of copies. Sources without any text are excluded.
    """
    return mix_sources(
        docs.select(*COLUMNS), compute_sampling_rates(docs, temperature=2.0)
    ).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the mixed corpus into pieces packed into 1,024-token sequences, preserving shuffled order and duplicates.

    A null or empty text yields only the separator token, and null ids are preserved. If split points have equal
    cost, the later one is used.
    """
    return pack_documents(docs, PackingConfig(capacity=1024, separator=0))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents.parquet` in that folder, storing each one's result as Parquet for the next."""
    docs = spark.read.parquet(location(sf_dir, "documents"))
    with materialization_settings(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_resumable(spark: SparkSession, data_dir: str, work_dir: str) -> str:
    """Like `run`, but checkpoint each stage's output under `work_dir` and return the final output path.

    Stages completed by an earlier call are skipped, so use a separate `work_dir` for each corpus. Every attempt
    writes to a new directory, which is recorded in a `<stage>.done` marker on success; nothing is overwritten.
    """
    work_folder = Folder(spark, work_dir)
    latest_path = location(data_dir, "documents")
    with materialization_settings(spark):
        for name, stage in STAGES:
            if not work_folder.exists(done_marker := f"{name}.done"):
                attempt_dir = work_folder.fresh_name(f"{name}/")
                write_files(
                    stage(spark, spark.read.parquet(latest_path), data_dir),
                    work_folder / attempt_dir,
                )
                work_folder.create_text(done_marker, attempt_dir)
            latest_path = work_folder / work_folder.read_text(done_marker)
    return latest_path


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences and print their folder."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "work_dir",
        help="where each stage's result is kept; a second run resumes from there",
    )
    print(run_resumable(get_spark("corpus pipeline"), **vars(parser.parse_args())))
