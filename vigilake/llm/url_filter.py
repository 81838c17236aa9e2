"""URL filtering by site rules, falling back to keyword matching when no rule applies."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    size,
    translate,
    when,
)

from vigilake.llm.frames import sanitize_text, with_struct_fields
from vigilake.llm.workers import apply_text_udf

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class SiteRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return concat(lit("."), host).endswith(
            f".{self.host.lower()}"
        ) & path.startswith(self.path)


@dataclass(frozen=True)
class Vocabulary:
    """A blocklist of URL terms.

    A single `strict` term blocks a URL. `soft` maps terms to weights, and blocks a URL only if at least
    `min_soft_terms` distinct terms match with a total weight of `min_soft_weight` or more.
    """

    strict: Sequence[str]
    soft: Mapping[str, int]
    min_soft_terms: int = 2
    min_soft_weight: int = 4


# Terms for pornography, gambling, pharmacy spam, piracy and ad spam. A soft term has weight 3 if it is rarely
# benign, 2 if it is often benign, and 1 if it is only a signal alongside a term of weight 3.
SPAM_VOCABULARY = Vocabulary(
    strict=(
        "porn",
        "porno",
        "xxx",
        "hentai",
        "casino",
        "casinos",
        "viagra",
        "cialis",
        "warez",
        "keygen",
    ),
    soft={
        **dict.fromkeys(
            (
                "adult",
                "sex",
                "nude",
                "escort",
                "bet",
                "bets",
                "betting",
                "poker",
                "jackpot",
            ),
            3,
        ),
        **dict.fromkeys(("pills", "payday", "torrent", "spam", "ads", "popunder"), 3),
        **dict.fromkeys(
            (
                "cams",
                "dating",
                "slots",
                "bonus",
                "cheap",
                "pharmacy",
                "loans",
                "replica",
                "crack",
            ),
            2,
        ),
        **dict.fromkeys(
            ("x", "hot", "free", "win", "buy", "click", "track", "tracker", "farm"), 1
        ),
    },
)


def _match_terms(pages_df: DataFrame, vocabulary: Vocabulary) -> Column:
    """Scan `url` once and return a struct of its distinct strict and soft terms and their total soft weight."""
    strict_terms = {term.lower() for term in vocabulary.strict}
    weights = {term.lower(): weight for term, weight in vocabulary.soft.items()}
    automaton = ahocorasick.Automaton()
    for term in strict_terms | weights.keys():
        automaton.add_word(term, term)
    automaton.make_automaton()

    def scan_url(url: str) -> tuple[list[str], list[str], int]:
        padded = f" {unquote(url).lower()} "
        matches = automaton.iter(padded) if len(automaton) else ()
        terms = {
            term
            for end, term in matches
            if not (padded[end - len(term)].isalpha() or padded[end + 1].isalpha())
        }
        return (
            sorted(terms & strict_terms),
            sorted(terms - strict_terms),
            sum(weights[term] for term in terms - strict_terms),
        )

    schema_ddl = (
        "strict_terms array<string>, soft_terms array<string>, soft_weight bigint"
    )
    return apply_text_udf(
        pages_df.sparkSession, scan_url, schema_ddl, sanitize_text("url")
    )


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: Vocabulary = SPAM_VOCABULARY,
) -> DataFrame:
    """Add the `host` and `path` of each `url`, its matched terms, the matching `rule`, and a `verdict`.

    The host follows the first `://` and ends before `/`, `?` or `#`; its ASCII letters are lowercased. The path
    runs up to `?` or `#`. The longest matching rule takes precedence, with ties going to the first listed. If no
    rule matches, the vocabulary is used. Terms are matched case-insensitively against the whole percent-decoded
    URL, and only when not adjacent to a letter, so `essex` and `specialist` are not false positives.

    A URL that is null or has no `://` gets an empty host and path; null and empty URLs are allowed. Rows are
    classified independently, with no length limit. Duplicates are kept; empty input returns no rows.
    """
    host, path = (
        regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_df = pages_df.withColumns(
        {"host": translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_matches = [
        (rule.fits(col("host"), col("path")), rule) for rule in sorted_rules
    ]
    has_min_soft_terms = size("soft_terms") >= vocabulary.min_soft_terms
    is_blocked = (size("strict_terms") > 0) | (
        has_min_soft_terms & (col("soft_weight") >= vocabulary.min_soft_weight)
    )
    term_verdict = when(is_blocked, BLOCK).otherwise(ALLOW)
    return with_struct_fields(
        parsed_df, _match_terms(pages_df, vocabulary)
    ).withColumns(
        {
            "rule": coalesce(
                *[when(is_match, rule.name) for is_match, rule in rule_matches],
                lit(None).cast("string"),
            ),
            "verdict": coalesce(
                *[when(is_match, rule.verdict) for is_match, rule in rule_matches],
                term_verdict,
            ),
        }
    )
