from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from vigilake.llm.rule_cascade import (
    PROSE_RULES,
    Rule,
    CascadeStep,
    apply_cascade,
    order_rules,
    plan_cascade,
)
from vigilake.llm.text import TextProfile


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, database=None)
@given(st.text(f"aAé😀# \n\r\v{chr(0x1C)}{chr(0xA0)}", max_size=60))
def test_text_profile_counts_match_reference(text):
    assert TextProfile(text).values(TextProfile.COUNTS) == reference_counts(text)


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rules = [Rule(name, bool) for name in ("slow", "broad", "redundant", "narrow")]
    rejected = np.array(
        [
            [1, 1, 1, 0],
            [1, 1, 1, 0],
            [1, 1, 0, 0],
            [1, 0, 0, 1],
            [1, 0, 0, 0],
            [0, 0, 0, 0],
        ],
        bool,
    )
    steps = order_rules(rules, np.array([100.0, 1, 1, 1]), rejected)
    result = [(step.rule.name, step.rejection_rate) for step in steps]
    assert result == [
        ("broad", 1 / 2),
        ("narrow", 1 / 3),
        ("slow", 1 / 2),
        ("redundant", 0),
    ]


def test_plan_cascade_measures_rule_costs_on_input_data(spark):
    slow = Rule(
        "slow", lambda profile: sum(range(300_000)) > 0 and profile.n_words < 50
    )
    fast = Rule("fast", lambda profile: profile.n_words < 50)
    docs = make_df(
        spark, [(seed, generate_text(seed, 10 * seed)) for seed in range(1, 11)]
    )
    first, second = plan_cascade(docs, [slow, fast])
    assert (first.rule, first.rejection_rate) == (
        fast,
        0.4,
    ) and first.seconds < second.seconds


def test_cascade_short_circuits_on_first_failure(spark):
    rules = [
        Rule("empty", lambda profile: profile.n_words == 0),
        Rule("needs_words", lambda profile: 1 / profile.n_words > 0.5),
    ]
    result = apply_cascade(
        make_df(spark, [(1, ""), (2, "a"), (3, "a b")]),
        [CascadeStep(rule, 0, 0) for rule in rules],
    )
    assert_same_rows(
        result.drop("text"),
        [(1, "empty", False), (2, "needs_words", False), (3, None, True)],
    )


def test_cascade_matches_full_rule_evaluation_on_prose_junk_and_edge_cases(spark):
    clean = generate_text(1, 200)
    junk = [
        clean.upper(),
        clean.replace(" ", " | "),
        "buy now " * 90,
        " ".join(map(str, range(1000, 1200))),
    ]
    rows = [*enumerate([clean, *junk]), *EDGE_CASE_ROWS]
    docs = with_conflicting_columns(make_df(spark, rows))
    result = records(apply_cascade(docs, plan_cascade(docs), TextProfile.COUNTS))
    assert_conflicting_columns_preserved(result)
    assert [row["doc_id"] for row in result if row["kept"]] == [
        0,
        9005,
        9006,
        9006,
        9006,
        None,
    ]
    for row, (_, text) in zip(result, rows, strict=True):
        assert tuple(row[name] for name in TextProfile.COUNTS) == reference_counts(text)
        assert row["kept"] != any(
            rule.rejects(TextProfile(text or "")) for rule in PROSE_RULES
        )


def test_empty_input_preserves_rule_order(spark):
    steps = plan_cascade(make_df(spark, []))
    assert (
        tuple(step.rule for step in steps) == PROSE_RULES
        and apply_cascade(make_df(spark, []), steps).isEmpty()
    )
