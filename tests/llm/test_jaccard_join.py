from collections import Counter
from itertools import combinations

import pytest

from tests.comparison import assert_same_rows, records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_df,
    generate_text,
    make_near_duplicate,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_linking import reference_connected_components, count_shuffled_rows
from vigilake.llm import jaccard_join
from vigilake.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    similar_pairs,
    with_components,
)
from vigilake.session import preferring
from vigilake.sources.scratch import materialize


def shingle_set(text: str | None, width: int) -> frozenset:
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(
    sets: dict[int, frozenset], threshold_percent: int
) -> list[tuple]:
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]
    return [
        (a, b, intersection, union)
        for a, b, intersection, union in pairs
        if intersection and 100 * intersection >= threshold_percent * union
    ]


@pytest.fixture
def texts(monkeypatch) -> list[str]:
    """Provide near duplicates around the thresholds, a transitive chain, a shared passage and very short texts.

    Also lowers `SLICE_BYTES` so that the texts are split across many batches.
    """
    monkeypatch.setattr(jaccard_join, "SLICE_BYTES", 20_000)
    words = [f"w{i}" for i in range(400)]
    return [
        *(
            make_near_duplicate(
                generate_text(seed % 6, 60 + 30 * (seed % 6)), seed, seed % 7
            )
            for seed in range(120)
        ),
        *(" ".join(words[start : start + 100]) for start in range(0, 40, 4)),
        *(
            " ".join(words[200 : 200 + length])
            for length in (10, 11, 12, 13, 14, 19, 20, 22)
        ),
        *(
            f"{generate_text(7, 100)} {generate_text(1000 + seed, 3 * seed)}"
            for seed in range(1, 12)
        ),
        *(
            "Hi there",
            "hi\tTHERE\n",
            "there hi",
            "hi",
            "É",
            "é",
            "a a a a a",
            "a a a a a a a",
            "",
            " ",
        ),
    ]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_components_match_brute_force(spark, texts, width, percent):
    sets = {doc_id: shingle_set(text, width) for doc_id, text in enumerate(texts)}
    components = reference_connected_components(
        sets, [pair[:2] for pair in brute_force_similar_pairs(sets, percent)]
    )
    actual_df = with_components(
        make_df(spark, list(enumerate(texts))), SimilarityConfig(width, percent / 100)
    )
    assert_same_rows(
        actual_df.drop("text"),
        [(doc_id, len(sets[doc_id]), components[doc_id]) for doc_id in sets],
    )


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (2, 55)])
def test_candidate_filters_keep_all_similar_pairs(spark, texts, width, percent):
    sets = {doc_id: shingle_set(text, width) for doc_id, text in enumerate(texts)}
    canonical_ids = {shingles: doc_id for doc_id, shingles in reversed(sets.items())}
    near_pairs = brute_force_similar_pairs(
        {doc_id: shingles for shingles, doc_id in canonical_ids.items()}, percent
    )
    exact_pairs = [
        (canonical_ids[shingles], doc_id, len(shingles), len(shingles))
        for doc_id, shingles in sets.items()
        if shingles and canonical_ids[shingles] != doc_id
    ]
    actual_df = similar_pairs(
        make_df(spark, list(enumerate(texts))), SimilarityConfig(width, percent / 100)
    )
    assert_same_rows(actual_df, near_pairs + exact_pairs)


def test_verification_shuffles_only_candidate_shingle_sets(spark):
    shingles_df = materialize(
        spark.range(5000).selectExpr("id AS node", "sequence(id, id + 99) AS shingles")
    )
    candidates_df = materialize(make_df(spark, [(0, 1), (0, 50)], "a bigint, b bigint"))
    with preferring(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        verified_df = SimilarityConfig().verify(candidates_df, shingles_df)
        assert 0 < count_shuffled_rows(verified_df) < 50
    assert_same_rows(verified_df, [(0, 1, 99, 101)])


NEAR_DUPLICATES = [
    (None, make_near_duplicate(generate_text(9005, 40_000), 0, 50)),
    (9500, generate_text(9007, 70).upper()),
]


def test_assigns_component_to_every_edge_case_row(spark):
    actual_rows = records(
        with_components(
            with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS + NEAR_DUPLICATES))
        )
    )
    assert_conflicting_columns_preserved(actual_rows)
    expected = [
        *((doc_id, doc_id) for doc_id, _ in EDGE_CASE_ROWS),
        (None, 9005),
        (9500, 9006),
    ]
    assert Counter(
        (row["doc_id"], row["component_id"]) for row in actual_rows
    ) == Counter(expected)
    assert all(
        row["n_shingles"] == len(shingle_set(row["text"], 5)) for row in actual_rows
    )


def test_keeps_one_row_per_component(spark):
    deduped_rows = records(
        drop_near_duplicates(
            with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS + NEAR_DUPLICATES))
        )
    )
    assert_conflicting_columns_preserved(deduped_rows)
    assert Counter((row["doc_id"], row["text"]) for row in deduped_rows) == Counter(
        set(EDGE_CASE_ROWS)
    )


def test_empty_input_returns_no_rows(spark):
    assert with_components(make_df(spark, [])).isEmpty()
