"""Apply quality rules as a cascade that short-circuits on a text's first failure.

Rule order affects the cost of filtering but not which texts are kept. `plan_cascade` therefore times each rule on
a sample and puts those with the most rejections per second first, as in Babu et al., "Adaptive Ordering
of Pipelined Stream Filters" (2004).
"""

import time
from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from vigilake.llm.frames import sanitize_text, with_struct_fields
from vigilake.llm.text import TextProfile
from vigilake.llm.workers import apply_text_udf


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextProfile], bool]


@dataclass(frozen=True)
class CascadeStep:
    """A rule, its mean time per sampled text, and its rejection rate among texts that passed the earlier steps."""

    rule: Rule
    seconds: float
    rejection_rate: float


MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

PROSE_RULES = (
    Rule("too_short", lambda profile: profile.n_words < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda profile: 100 * profile.n_repeat_words
        > MAX_REPEAT_PERCENT * profile.n_words,
    ),
    Rule("odd_word_length", lambda profile: not 2 <= profile.mean_word_length <= 12),
    Rule("many_symbols", lambda profile: profile.symbols_per_word > 0.1),
    Rule("much_punctuation", lambda profile: profile.punctuation_per_word > 1),
    Rule("few_letters", lambda profile: profile.letter_share < 0.6),
    Rule("mostly_capitals", lambda profile: profile.capital_share > 0.5),
    Rule("many_digits", lambda profile: profile.digit_share > 0.25),
    Rule("repeated_lines", lambda profile: profile.dup_line_share > 0.5),
    Rule("one_word_dominates", lambda profile: profile.top_word_share > 0.3),
)


def order_rules(
    rules: Sequence[Rule], seconds: np.ndarray, rejected: np.ndarray
) -> list[CascadeStep]:
    """Greedily order rules by rejections per second, given their costs and a row of rejection flags per sampled text.

    Each step counts only the texts not yet rejected, so a rule that overlaps with an earlier one ranks lower.
    Ties are broken by lower cost, then by input order.
    """
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        rates = rejected.sum(axis=0) / max(len(rejected), 1)
        *_, best = min((-rates[i] / seconds[i], seconds[i], i) for i in remaining)
        steps.append(CascadeStep(rules[best], float(seconds[best]), float(rates[best])))
        remaining.remove(best)
        rejected = rejected[~rejected[:, best]]
    return steps


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    report: Sequence[str] = (),
    sample_size: int = 1000,
) -> list[CascadeStep]:
    """Benchmark every rule on a random sample of about `sample_size` texts, and order the rules by the results.

    The statistics in `report` are computed for every text anyway, so they are excluded from the rule timings.
    If `docs` is empty, the rules keep their input order.
    """

    def benchmark_rules(text: str) -> tuple[list[float], list[bool]]:
        base_profile = TextProfile(text)
        base_profile.values(report)
        seconds, rejections = [], []
        for rule in rules:
            profile = copy(base_profile)
            start_time = time.thread_time()
            rejections.append(bool(rule.rejects(profile)))
            seconds.append(time.thread_time() - start_time)
        return seconds, rejections

    sample = docs.select("text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    benchmark = apply_text_udf(
        docs.sparkSession,
        benchmark_rules,
        "seconds array<double>, rejected array<boolean>",
        sanitize_text(),
    )
    results = with_struct_fields(sample, benchmark).drop("text").collect()
    shape = (len(results), len(rules))
    seconds = np.reshape([row.seconds for row in results], shape).sum(axis=0) / max(
        len(results), 1
    )
    rejected = np.reshape([row.rejected for row in results], shape).astype(bool)
    return order_rules(rules, np.maximum(seconds, 1e-9), rejected)


def apply_cascade(
    docs: DataFrame, steps: Sequence[CascadeStep], report: Sequence[str] = ()
) -> DataFrame:
    """Add the statistics in `report`, the first rule that a text fails (`rejected_by`, or null), and `kept`.

    Later rules, and the statistics that only they need, are skipped. Each row is evaluated independently on its full
    text, so duplicate rows get the same result. Null text is treated as empty. Empty input gives empty output.
    """

    def evaluate_text(text: str) -> tuple:
        profile = TextProfile(text)
        rejected_by = next(
            (step.rule.name for step in steps if step.rule.rejects(profile)), None
        )
        return *profile.values(report), rejected_by, rejected_by is None

    schema = ", ".join(
        [*TextProfile.fields(report), "rejected_by string", "kept boolean"]
    )
    return with_struct_fields(
        docs, apply_text_udf(docs.sparkSession, evaluate_text, schema, sanitize_text())
    )
