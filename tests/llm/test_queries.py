"""Test the built-in queries on generated tables against SQL, Python references or held-out labels."""

import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, records
from tests.llm.corpus import get_data_dir
from tests.llm.test_packing import validate_and_sort_pieces
from tests.llm.test_rule_cascade import reference_counts
from tests.llm.test_token_counts import ids_of
from vigilake.llm import queries
from vigilake.plans.statements import expected_sql


def read_column_by_doc_id(table: str, column: str) -> dict:
    return {
        row["doc_id"]: row[column]
        for row in pq.read_table(
            f"{get_data_dir('sf0.01')}/{table}.parquet"
        ).to_pylist()
    }


@pytest.mark.parametrize(
    "ready_made", [queries.columnar_top_k_search, queries.ngram_jaccard_join]
)
def test_exact_queries_match_reference_sql(spark, ready_made):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(
                f"{get_data_dir('sf0.01')}/{name}.parquet"
            ).create_view(name)
        expected = connection.sql(expected_sql(ready_made)).to_arrow_table()
    result = ready_made(spark, get_data_dir("sf0.01")).toArrow()
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(result, expected)


def test_quality_prediction_accuracy_on_held_out_documents(spark):
    labels = read_column_by_doc_id("labels", "quality")
    result = records(queries.rule_ensemble_quality(spark, get_data_dir("sf0.01")))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in result
    )
    eval_rows = [row for row in result if row["held_out"] and row["doc_id"] in labels]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in eval_rows])
        >= 0.93
    )


def test_language_id_accuracy_on_held_out_documents(spark):
    languages = read_column_by_doc_id("documents", "lang")
    result = records(queries.bloom_language_id(spark, get_data_dir("sf0.01")))
    assert (
        np.mean(
            [
                row["lang_pred"] == languages[row["doc_id"]]
                for row in result
                if row["held_out"]
            ]
        )
        >= 0.98
    )


def test_cascade_matches_reference_counts_and_labels(spark):
    texts = read_column_by_doc_id("documents", "text")
    labels = read_column_by_doc_id("labels", "quality")
    result = records(queries.quality_rule_cascade(spark, get_data_dir("sf0.01")))
    for doc_id, *counts, base_failed, kept in map(dict.values, result):
        assert tuple(counts) == reference_counts(texts[doc_id]) and not (
            base_failed and kept
        )
        assert base_failed == (counts[0] < 50 or 2 * counts[4] > counts[0])
    eval_rows = [
        row for row in result if not row["base_failed"] and row["doc_id"] in labels
    ]
    assert np.mean([row["kept"] == labels[row["doc_id"]] for row in eval_rows]) >= 0.95


def test_vocabulary_filter_blocks_only_spam_hosts(spark):
    rows_without_rule = records(
        queries.url_vocabulary_filter(spark, get_data_dir("sf0.01")).filter(
            "rule IS NULL"
        )
    )
    assert rows_without_rule and all(
        (row["verdict"] == "block") == ("-" in row["host"]) for row in rows_without_rule
    )


def test_mixture_size_approximates_corpus_size(spark):
    mixed = records(queries.poisson_source_mixing(spark, get_data_dir("sf0.01")))
    assert sum(row["n_chars"] for row in mixed) == pytest.approx(
        sum(read_column_by_doc_id("documents", "n_chars").values()), 0.2
    )


def test_fuzzy_line_dedup_removes_duplicate_lines(spark):
    result = records(queries.fuzzy_line_dedup(spark, get_data_dir("sf0.01")))
    line_counts = Counter(
        line
        for row in result
        for line in row["text"].split("\n")
        if any(map(str.isalnum, line))
    )
    distinct_input_lines = {
        line
        for text in read_column_by_doc_id("documents", "text").values()
        for line in text.split("\n")
    }
    assert max(line_counts.values()) == 1 and 0.9 * len(distinct_input_lines) < len(
        line_counts
    ) < len(distinct_input_lines)


def test_token_counts_after_masking_match_full_recount(spark):
    texts = read_column_by_doc_id("documents", "text")
    result = records(queries.edit_aware_token_counts(spark, get_data_dir("sf0.01")))
    for row in result:
        masked, n_edits = re.subn(
            queries.CONTACT_PATTERN,
            queries.CONTACT_MASK,
            texts[row["doc_id"]],
            flags=re.ASCII,
        )
        expected = len(ids_of(texts[row["doc_id"]])), n_edits, len(ids_of(masked))
        assert (row["tokens_before"], row["n_edits"], row["tokens_after"]) == expected
    assert (
        0
        < sum(row["encoded_chars"] for row in result)
        < 0.05 * sum(row["chars_before"] for row in result)
    )


def test_packing_includes_every_token_once_with_little_padding(spark):
    pieces = validate_and_sort_pieces(
        records(queries.order_preserving_packing(spark, get_data_dir("sf0.01"))), 1024
    )
    tokens_by_doc = {
        doc_id: np.array([*ids_of(text), 0], "<u4")
        for doc_id, text in read_column_by_doc_id("documents", "text").items()
    }
    packed_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in map(dict.values, pieces):
        assert (start, doc_tokens) == (
            packed_counts[doc_id],
            len(tokens_by_doc[doc_id]),
        )
        assert checksum == zlib.crc32(tokens_by_doc[doc_id][start : start + length])
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert packed_counts.total() > 0.96 * 1024 * len(
        {piece["sequence_id"] for piece in pieces}
    )
