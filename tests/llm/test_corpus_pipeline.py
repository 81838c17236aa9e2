from collections import Counter

import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows, records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_df,
    generate_text,
    make_near_duplicate,
    with_conflicting_columns,
)
from tests.llm.test_packing import validate_and_sort_pieces
from tests.llm.test_token_counts import ids_of

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
UNLABELLED_ROWS = [(*row, None, None, None) for row in EDGE_CASE_ROWS]


@pytest.fixture
def run_stages(spark, tmp_path, monkeypatch):
    """Provide a function that runs the pipeline on the given rows and returns each stage's materialized output."""
    stage_outputs = []
    materialize = corpus_pipeline.materialize
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: stage_outputs.append(materialize(df)) or stage_outputs[-1],
    )

    def run(rows: list[tuple]) -> list[list[dict]]:
        with_conflicting_columns(make_df(spark, rows, DOCS_SCHEMA)).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        assert corpus_pipeline.run(spark, str(tmp_path)) is stage_outputs[-1]
        assert all(
            result.dtypes == make_df(spark, [], DOCS_SCHEMA).dtypes
            for result in stage_outputs[:-1]
        )
        return list(map(records, stage_outputs))

    return run


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(make_df(spark, UNLABELLED_ROWS, DOCS_SCHEMA))


def test_each_stage_processes_previous_stage_output(run_stages):
    footer = generate_text(500, 12)
    clean_texts = {seed: generate_text(seed, 150) for seed in range(40)}
    rows = [
        (seed, f"{text}\n{footer}", "north", "web" if seed % 8 else "books", 0)
        for seed, text in clean_texts.items()
    ]
    rows += [
        (100, clean_texts[1], "north", "web", 0),
        (
            101,
            make_near_duplicate(clean_texts[2].replace("\n", " "), 0, 1),
            "north",
            "web",
            0,
        ),
    ]
    rows += [(102, generate_text(102, 50, "east"), None, "web", 0), *UNLABELLED_ROWS]
    language_filtered, line_deduped, doc_deduped, mixed, packed = run_stages(rows)

    def count_edge_case_ids(stage_rows: list[dict]) -> Counter:
        return Counter(
            row["doc_id"] for row in stage_rows if row["doc_id"] not in clean_texts
        )

    assert count_edge_case_ids(language_filtered) == {
        100: 1,
        101: 1,
        9005: 1,
        9006: 3,
        None: 1,
    }
    assert count_edge_case_ids(line_deduped) == {101: 1, 9005: 1, 9006: 2, None: 1}
    assert count_edge_case_ids(doc_deduped) == {9005: 1, 9006: 2, None: 1}
    retained_texts = {
        row["doc_id"]: row["text"]
        for row in doc_deduped
        if row["doc_id"] in clean_texts
    }
    assert retained_texts == clean_texts | {0: f"{clean_texts[0]}\n{footer}"}
    assert all(
        row["lang"] == "north" and row["n_chars"] == len(row["text"])
        for row in doc_deduped
    )
    assert (
        all(row in doc_deduped for row in mixed)
        and max(Counter(row["text"] for row in mixed).values()) > 1
    )
    assert sum(
        piece["length"] for piece in validate_and_sort_pieces(packed, 1024)
    ) == sum(len(ids_of(row["text"])) + 1 for row in mixed)


def test_near_duplicates_with_edits_in_many_lines_are_fully_removed(spark):
    line_lengths = (6, 9, 12, 20, 30, 45, 60, 80)
    originals = [
        [
            generate_text(10 * seed + i, n, words_per_line=99)
            for i, n in enumerate(line_lengths)
        ]
        for seed in range(10)
    ]
    near_duplicates = [
        [make_near_duplicate(line, seed, 1) for line in lines[:6]] + lines[6:]
        for seed, lines in enumerate(originals)
    ]
    texts = ["\n".join(lines) for lines in originals + near_duplicates]
    rows = [
        (doc_id, text, "north", "web", len(text)) for doc_id, text in enumerate(texts)
    ]
    line_deduped_df = corpus_pipeline.remove_repeated_lines(
        spark, make_df(spark, rows, DOCS_SCHEMA), ""
    )
    assert_same_rows(
        corpus_pipeline.remove_near_duplicates(spark, line_deduped_df, ""),
        rows[: len(originals)],
    )


def test_all_stages_handle_empty_input(run_stages):
    assert run_stages([]) == [[]] * 5


def test_language_filter_without_labels_keeps_all_texts_with_letters(spark):
    docs = make_df(
        spark,
        [
            (1, "word", None, None, 4),
            (2, "123", None, None, 3),
            (3, None, None, None, None),
        ],
        DOCS_SCHEMA,
    )
    assert [
        row["doc_id"]
        for row in records(corpus_pipeline.keep_known_languages(spark, docs, ""))
    ] == [1]


def test_language_filter_drops_unlabelled_language_in_same_script(spark):
    # Simulate a language closely related to the training language by changing the vowels in a few syllables.
    related_texts = [
        generate_text(seed, 150).translate(str.maketrans("oe", "ao"))
        for seed in range(50, 60)
    ]
    rows = [
        (seed, generate_text(seed, 150), "north" if seed < 40 else None, "web", 0)
        for seed in range(50)
    ]
    rows += [
        (doc_id, text, None, "web", 0) for doc_id, text in enumerate(related_texts, 50)
    ]
    filtered_rows = records(
        corpus_pipeline.keep_known_languages(
            spark, make_df(spark, rows, DOCS_SCHEMA), ""
        )
    )
    assert sorted((row["doc_id"], row["lang"]) for row in filtered_rows) == [
        (seed, "north") for seed in range(50)
    ]


def test_line_dedup_removes_duplicate_rows_and_keeps_other_edge_cases(spark, odd_docs):
    expected = [
        (doc_id, text, None, None, None if text is None else len(text))
        for doc_id, text in set(EDGE_CASE_ROWS)
    ]
    assert_same_rows(
        corpus_pipeline.remove_repeated_lines(spark, odd_docs, ""), expected
    )


def test_near_dedup_removes_duplicate_rows_and_keeps_other_edge_cases(spark, odd_docs):
    assert_same_rows(
        corpus_pipeline.remove_near_duplicates(spark, odd_docs, ""),
        set(UNLABELLED_ROWS),
    )


def test_mixing_samples_edge_case_rows_unchanged(spark, odd_docs):
    sampled_rows = {
        tuple(row.values()) for row in records(corpus_pipeline.mix(spark, odd_docs, ""))
    }
    assert sampled_rows and sampled_rows <= set(UNLABELLED_ROWS)
    assert corpus_pipeline.mix(
        spark, odd_docs.filter("text IS NULL OR text = ''"), ""
    ).isEmpty()


def test_packing_includes_all_edge_case_rows(spark, odd_docs):
    pieces = validate_and_sort_pieces(
        records(corpus_pipeline.pack(spark, odd_docs, "")), 1024
    )
    first_pieces = [
        (piece["doc_id"], piece["doc_tokens"])
        for piece in pieces
        if piece["start"] == 0
    ]
    assert first_pieces == [
        (doc_id, len(ids_of(text)) + 1) for doc_id, text in EDGE_CASE_ROWS
    ]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    input_counts = []
    conditions = iter(["id > 0", "assert_true(id < 3, 'lost') IS NULL", "id < 3"])

    def stage(spark, docs, data_dir):
        input_counts.append(docs.count())
        return docs.filter(next(conditions))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", stage), ("second", stage)]
    )
    spark.range(5).write.parquet(str(tmp_path / "documents.parquet"))
    args = spark, str(tmp_path), str(tmp_path / "work")
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run_resumable(*args)
    output_path = corpus_pipeline.run_resumable(*args)
    assert corpus_pipeline.run_resumable(*args) == output_path and input_counts == [
        5,
        4,
        4,
    ]
    assert_same_rows(spark.read.parquet(output_path), [(1,), (2,)])
