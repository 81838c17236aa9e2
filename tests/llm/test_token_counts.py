import re
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit
from tokenizers import Tokenizer

from tests.comparison import records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from vigilake.llm.token_counts import (
    TokenTree,
    apply_edits,
    replace_matches,
    with_token_trees,
)
from vigilake.llm.tokenizer import default_tokenizer_path, encoder

REFERENCE_TOKENIZER = Tokenizer.from_file(default_tokenizer_path())
FRAGMENTS = [
    *" \n\t.'1aé語",
    "  ",
    " the",
    "'s",
    "ll",
    "😀",
    "<|endoftext|>",
    *map(chr, (0x1C, 0x85, 0xA0, 0x2003)),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


def ids_of(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def encode_word_by_word(texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder(default_tokenizer_path()).encode(
        pa.array(["skipped", *texts])[1:]
    )
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, max_size=4))
def test_per_word_encoding_matches_reference_tokenizer(texts):
    assert encode_word_by_word(texts) == list(map(ids_of, texts))


def test_pretokenization_matches_reference_for_common_characters():
    texts = [
        f"a{c}b {c}{c}1{c}. '{c}  {c} "
        for c in map(chr, [*range(0x530), *range(0x2000, 0x2070)])
    ]
    assert encode_word_by_word(texts) == list(map(ids_of, texts))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        encoder(default_tokenizer_path().replace("byte_bpe_50k", "word_bpe_49k"))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 400), st.integers(0, 90), TEXTS, st.sampled_from([1, 1, 25])
        ),
        max_size=8,
    )
)
def test_token_tree_counts_are_correct_after_each_edit(edits):
    text = ""
    tree = TokenTree("", [0, 0], [0, 0], ids_of)
    for start, length, replacement, repeats in [(0, 0, "a b\n c ", 45), *edits]:
        tree.edit(start, length, replacement * repeats)
        text = text[:start] + replacement * repeats + text[start + length :]
        assert (tree.text, tree.chars[1], tree.tokens[1]) == (
            text,
            len(text),
            len(ids_of(text)),
        )


def test_persisted_trees_update_incrementally_across_edit_batches(spark, tmp_path):
    with_token_trees(make_df(spark, [(1, generate_text(1, 5000))])).write.parquet(
        str(tmp_path / "trees")
    )
    edited_docs = apply_edits(
        spark.read.parquet(str(tmp_path / "trees")),
        expr("array((7000, 3, 'new words'))"),
    )
    (row,) = records(
        apply_edits(edited_docs, expr("array((7004, 30, ''), (0, 0, 'Title\\n'))"))
    )
    assert (
        row["text"]
        == f"Title\n{generate_text(1, 5000)[:7000]}new {generate_text(1, 5000)[7028:]}"
    )
    assert (row["n_tokens"], row["n_edits"]) == (len(ids_of(row["text"])), 2) and row[
        "encoded_chars"
    ] < 600


def test_replace_matches_handles_edge_case_rows(spark):
    docs = with_token_trees(
        with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS))
    ).withColumn("before", col("n_tokens"))
    result = records(replace_matches(docs, r"[0-9]+|😀|vikvik", "<n>"))
    assert_conflicting_columns_preserved(result)
    for row, (_, text) in zip(result, EDGE_CASE_ROWS, strict=True):
        assert row["text"] == (text and re.sub(r"[0-9]+|😀|vikvik", "<n>", text))
        assert (row["before"], row["n_tokens"]) == (
            len(ids_of(text)),
            len(ids_of(row["text"])),
        )


def test_replace_matches_handles_long_text_where_every_word_matches(spark):
    docs = with_token_trees(make_df(spark, [(1, " ".join(map(str, range(30_000))))]))
    (row,) = records(replace_matches(docs, r"[0-9]+", "n"))
    assert (row["text"], row["n_edits"], row["n_tokens"]) == (
        " ".join("n" * 30_000),
        30_000,
        30_000,
    )


def test_handles_null_or_out_of_range_edits_and_stale_trees(spark):
    cases = [
        ("abc", None, "abc"),
        ("abc", [None, (None, 1, "x")], "abc"),
        ("abc", [(1, None, "x"), (3, 99, None)], "axb"),
        ("abc", [(-2, 3, "x"), (99, 1, "y")], "xbcy"),
        (None, [(5, 1, "x")], "x"),
        (None, [], None),
    ]
    docs = make_df(
        spark,
        cases,
        "text string, edits array<struct<a int, b int, c string>>, expected string",
    )
    stale = docs.withColumns(
        {"n_tokens": lit(9), "tree_chars": lit([0, 9]), "tree_tokens": lit([0, 9])}
    )
    for row in records(
        apply_edits(with_token_trees(docs).unionByName(stale), col("edits"))
    ):
        assert (row["text"], row["n_tokens"]) == (
            row["expected"],
            len(ids_of(row["expected"])),
        )


def test_empty_input_returns_no_rows(spark):
    assert replace_matches(with_token_trees(make_df(spark, [])), "a", "b").isEmpty()
