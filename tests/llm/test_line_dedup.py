import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    greatest,
    levenshtein,
    lit,
)

from tests.comparison import records, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_df,
    generate_text,
    make_near_duplicate,
    with_conflicting_columns,
)
from tests.llm.test_linking import reference_connected_components, count_shuffled_rows
from vigilake.llm import line_dedup, linking
from vigilake.llm.line_dedup import dedup_lines, within_edit_distance
from vigilake.llm.linking import linked_groups
from vigilake.session import preferring
from vigilake.sources.scratch import materialize


def edit_distance(left, right) -> int:
    prev_costs = list(range(len(right) + 1))
    for row, left_item in enumerate(left, 1):
        costs = [row]
        for column, right_item in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (left_item != right_item),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
        prev_costs = costs
    return prev_costs[-1]


def are_similar(left: list[str], right: list[str], percent: int = 80) -> bool:
    return 100 * edit_distance(left, right) <= (100 - percent) * max(
        len(left), len(right)
    )


def get_removed_line_indices(
    spark, tokenized_lines: list[list[str]], **options
) -> set[int]:
    """Deduplicate the lines as single-line documents and return the indices of those removed."""
    docs = make_df(
        spark, [(i, " ".join(words)) for i, words in enumerate(tokenized_lines)]
    )
    return {
        row["doc_id"]
        for row in records(dedup_lines(docs, **options))
        if row["removed_lines"]
    }


def test_similarity_threshold_is_exact_across_line_lengths(spark):
    pairs = []
    for length in (4, 5, 9, 10, 14, 20, 35, 55, 110, 300):
        # Evenly spaced substitutions, deletions and insertions leave the fewest n-grams intact.
        for n_deleted, inserted in ((1, ["new"]), (1, []), (0, ["new"])):
            for n_edits in (length // 5, length // 5 + 1, length // 4, length // 4 + 1):
                original = [f"w{len(pairs)}x{pos}" for pos in range(length)]
                variant = list(original)
                for pos in reversed(
                    [
                        (2 * edit + 1) * length // (2 * n_edits)
                        for edit in range(n_edits)
                    ]
                ):
                    variant[pos : pos + n_deleted] = inserted
                pairs.append((original, variant))
    expected = {2 * i + 1 for i, pair in enumerate(pairs) if are_similar(*pair)}
    assert 0 < len(expected) < len(pairs)
    assert (
        get_removed_line_indices(spark, [words for pair in pairs for words in pair])
        == expected
    )


@pytest.mark.parametrize("percent", [80, 60])
def test_dedup_matches_brute_force_with_small_vocabulary(spark, percent):
    rng = random.Random(2)
    lines = [
        rng.choices("abc" if percent == 80 else "abcde", k=rng.randint(1, 14))
        for _ in range(200)
    ]
    edges = [
        pair
        for pair in combinations(range(200), 2)
        if are_similar(*(lines[node] for node in pair), percent)
    ]
    expected = {
        node
        for node, root in reference_connected_components(range(200), edges).items()
        if root != node
    }
    assert (
        get_removed_line_indices(spark, lines, min_similarity=percent / 100) == expected
    )


def test_dedup_matches_brute_force_with_shared_passage(spark):
    rng = random.Random(3)
    passage = [f"p{pos}" for pos in range(12)]
    lines = [
        [f"w{i}", *rng.choices("abcd", k=rng.randint(0, 7)), *passage]
        for i in range(250)
    ]
    edges = [
        pair
        for pair in combinations(range(250), 2)
        if are_similar(*(lines[node] for node in pair))
    ]
    expected = {
        node
        for node, root in reference_connected_components(range(250), edges).items()
        if root != node
    }
    assert get_removed_line_indices(spark, lines) == expected


@pytest.mark.parametrize("percent", [80, 70, 50])
def test_detects_short_near_duplicates_with_edits_at_any_position(spark, percent):
    lines = []
    for i, edit_positions in enumerate(combinations(range(10), (100 - percent) // 10)):
        original = [f"w{i}x{pos}" for pos in range(10)]
        lines += [
            original,
            [
                f"{word}y" if pos in edit_positions else word
                for pos, word in enumerate(original)
            ],
        ]
    assert get_removed_line_indices(spark, lines, min_similarity=percent / 100) == set(
        range(1, len(lines), 2)
    )


def test_lines_matching_only_on_first_and_last_words_share_no_ngrams(spark):
    docs = make_df(spark, [(i, f"The a{i} b{i} c{i} end") for i in range(50)])
    signatures = line_dedup._line_signatures(docs, line_dedup.SEPARATORS).withColumn(
        "node", col("place.document.doc_id")
    )
    assert line_dedup._shared_ngrams(signatures, 4).isEmpty()


def test_ngrams_are_not_shuffled_as_individual_rows(spark, monkeypatch):
    shuffle_counts = []

    def materialize_spy(df):
        shuffle_counts.append(count_shuffled_rows(df))
        return materialize(df)

    monkeypatch.setattr(line_dedup, "materialize", materialize_spy)
    docs = make_df(
        spark,
        [(i, " ".join(f"w{i % 99}x{pos}" for pos in range(1000))) for i in range(100)],
    )
    signatures = line_dedup._line_signatures(docs, line_dedup.SEPARATORS).withColumn(
        "node", col("place.document.doc_id")
    )
    shared = (
        line_dedup._shared_ngrams(signatures.coalesce(4), 4)
        .groupBy("nodes")
        .agg(F.sum("grams").alias("grams"))
    )
    assert records(shared) == [{"nodes": [0, 99], "grams": 1001}]
    assert 0 < sum(shuffle_counts) < 2000


def test_postings_exclude_lines_without_similar_length_candidates(spark):
    docs = make_df(
        spark,
        [
            (length, " ".join(f"w{pos}" for pos in range(length)))
            for length in (20, 40, 80, 90)
        ],
    )
    signatures = line_dedup._line_signatures(docs, line_dedup.SEPARATORS).withColumn(
        "node", col("place.document.doc_id")
    )
    assert {
        row["node"] for row in records(line_dedup._ngram_postings(signatures, 0.8))
    } == {80, 90}


@pytest.mark.parametrize("percent", [95, 80, 50])
def test_detects_lines_truncated_to_similarity_threshold(spark, percent):
    lines = []
    for length in range(2, 150):
        original = [f"w{length}x{pos}" for pos in range(length)]
        lines += [original, original[length * (100 - percent) // 100 :]]
    assert get_removed_line_indices(spark, lines, min_similarity=percent / 100) == set(
        range(1, len(lines), 2)
    )


def test_distinct_words_are_never_treated_as_equal(spark):
    assert (
        get_removed_line_indices(
            spark, [["one", "two", "three", f"a{i}", f"b{i}"] for i in range(700)]
        )
        == set()
    )


def test_words_with_colliding_codes_count_as_an_edit(spark):
    words = spark.range(2000).select(concat(lit("w"), "id").alias("word"))
    by_code = words.groupBy(line_dedup._encode_words(array("word"))).agg(
        F.min("word").alias("a"), F.max("word").alias("b")
    )
    word_a, word_b = min(collect_rows(by_code.filter("a != b").select("a", "b")))
    lines = [
        f"a b c {word_a} d",
        f"a b c {word_b} e",
        f"f g h {word_a} i",
        f"f g h {word_b} i",
    ]
    assert get_removed_line_indices(spark, [line.split() for line in lines]) == {3}


def test_near_duplicates_sharing_many_ngrams_get_one_posting_each(spark, monkeypatch):
    posting_counts = []
    original = [f"w{pos}" for pos in range(300)]

    def linked_groups_spy(postings, *args):
        posting_counts.append(postings.count())
        return linked_groups(postings, *args)

    monkeypatch.setattr(line_dedup, "linked_groups", linked_groups_spy)
    assert get_removed_line_indices(spark, [original, [*original, "more"]]) == {1}
    assert posting_counts == [2]


@pytest.mark.parametrize("copies", [100, 400])
def test_comparisons_stay_linear_for_near_duplicates_mixed_with_fragments(
    spark, monkeypatch, copies
):
    pair_counts = []
    original = [f"w{pos}" for pos in range(120)]
    near_duplicates = [
        make_near_duplicate(" ".join(original), seed, 5).split()
        for seed in range(copies)
    ]

    def linked_groups_spy(postings, is_candidate, verify):
        return linked_groups(
            postings,
            is_candidate,
            lambda pairs: pair_counts.append(pairs.count()) or verify(pairs),
        )

    monkeypatch.setattr(line_dedup, "linked_groups", linked_groups_spy)
    assert get_removed_line_indices(
        spark, [original[:70], original[50:], *near_duplicates]
    ) == set(range(3, copies + 2))
    assert sum(pair_counts) < 6 * copies


def test_shared_passage_does_not_cause_repeated_word_shuffles(spark, monkeypatch):
    word_shuffle_counts = []
    verify_shuffle_counts = []
    passage = [f"p{pos}" for pos in range(20)]

    def materialize_spy(df, **options):
        word_shuffle_counts.append(count_shuffled_rows(df, "words"))
        return materialize(df, **options)

    def link_single_pair(postings, is_candidate, verify):
        edges = verify(
            materialize(
                postings.agg(
                    F.min("member.node").alias("a"), F.max("member.node").alias("b")
                )
            )
        )
        verify_shuffle_counts.append(count_shuffled_rows(edges))
        return edges.select(
            explode(array("a", "b")).alias("node"), col("a").alias("component")
        )

    monkeypatch.setattr(line_dedup, "materialize", materialize_spy)
    monkeypatch.setattr(linking, "materialize", materialize_spy)
    monkeypatch.setattr(line_dedup, "linked_groups", link_single_pair)
    with preferring(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            len(
                get_removed_line_indices(
                    spark, [[f"w{i}", *passage] for i in range(300)]
                )
            )
            == 1
        )
    assert (sum(word_shuffle_counts), 0 < sum(verify_shuffle_counts) < 50) == (
        300,
        True,
    )


def test_deduplicates_large_cluster_and_keeps_partially_overlapping_lines(spark):
    passage = [f"p{pos}" for pos in range(20)]
    overlapping_lines = [
        [*(f"q{i}x{pos}" for pos in range(6)), *passage] for i in range(50)
    ]
    near_duplicates = [
        [*passage[: i % 20], f"w{i}", *passage[i % 20 :]] for i in range(5000)
    ]
    assert get_removed_line_indices(
        spark, [*overlapping_lines, *near_duplicates]
    ) == set(range(51, 5050))


def test_within_edit_distance_matches_full_levenshtein(spark):
    rng, cases = random.Random(0), []
    for length in (1, 5, 30, 300, 2500):
        left = "".join(rng.choices("abcé語", k=length))
        cases += [
            (left, left[length // 10 :] + "x" * (length // 8)),
            (left, left.replace("ab", "b")),
            (left, left[::-1]),
        ]
    left = col("one")
    right = col("other")
    distance = levenshtein("one", "other")
    at_limit = within_edit_distance(left, right, distance)
    over_limit = within_edit_distance(left, right, greatest(distance - 1, lit(0)))
    result = make_df(spark, cases, "one string, other string").select(
        at_limit.alias("at"), over_limit == (distance == 0)
    )
    assert set(collect_rows(result)) == {(True, True)}


def test_keeps_first_line_of_each_connected_component(spark):
    originals = [generate_text(seed, 90, words_per_line=99) for seed in range(15)]
    near_duplicates = [
        make_near_duplicate(line, seed, 1 + seed // 3)
        for line in originals
        for seed in range(6)
    ]
    reordered = [" ".join(reversed(line.split())) for line in originals]
    lines = [
        *originals,
        *near_duplicates,
        *reordered,
        *(line.upper().replace(" ", ",  ") for line in originals),
        *near_duplicates[:9],
    ]
    random.Random(1).shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    docs = make_df(spark, list(enumerate(texts)))

    line_ids = range(len(lines))
    tokenized_lines = [re.findall(r"\w+", line.lower()) for line in lines]
    edges = [
        (a, b)
        for a, b in combinations(line_ids, 2)
        if are_similar(tokenized_lines[a], tokenized_lines[b])
    ]
    components = reference_connected_components(line_ids, edges)
    for row in records(dedup_lines(docs)):
        doc_line_ids = range(4 * row["doc_id"], 4 * row["doc_id"] + 4)
        assert row["text"] == "\n".join(
            lines[i] for i in doc_line_ids if components[i] == i
        )
        assert row["removed_lines"] == [
            i % 4 for i in doc_line_ids if components[i] != i
        ]
    assert len(set(components.values())) == len(originals) + len(reordered)


def test_ignore_digits_deduplicates_lines_differing_only_in_digits(spark):
    bodies = [f"{generate_text(day, 30)}\n10 20 30" for day in range(28)]
    dated_texts = [
        f"{body}\nPosted 2026-02-{day + 1:02}, {day * 37} views"
        for day, body in enumerate(bodies)
    ]
    result = dedup_lines(
        make_df(spark, list(enumerate(dated_texts))), ignore_digits=True
    )
    assert sorted(collect_rows(result.select("doc_id", "text"))) == list(
        enumerate([dated_texts[0], *bodies[1:]])
    )


def test_dedup_handles_edge_case_rows(spark):
    long_line = generate_text(1, 30_000, words_per_line=10**6)
    expected_by_row = {
        (2, "\n---\nHOME, page!\n\n---"): "\n---\n\n---",
        (3, make_near_duplicate(long_line, 0, 10)): "",
        (None, "home page"): "",
    }
    expected_by_row[1, f"Home page\nÉté\nété.\n{long_line}"] = (
        f"Home page\nÉté\n{long_line}"
    )
    result = records(
        dedup_lines(
            with_conflicting_columns(
                make_df(spark, [*EDGE_CASE_ROWS, *expected_by_row])
            )
        )
    )
    assert_conflicting_columns_preserved(result)
    expected = [
        *set(EDGE_CASE_ROWS),
        *((doc_id, text) for (doc_id, _), text in expected_by_row.items()),
    ]
    assert sorted(((row["doc_id"], row["text"]) for row in result), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_df(spark, [])).isEmpty()
