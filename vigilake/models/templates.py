"""Log template mining for free-text messages.

IP addresses, numbers and hexadecimal strings are masked by regex. Other variable tokens are learned from the data:
messages with the same first token form a family, and a token is constant if it appears in enough of the family's
distinct normalized messages. Counting distinct messages rather than rows prevents a heavily attacked account name
from being treated as a constant. Rare tokens are masked only in positions observed to vary, so a new message type
keeps its tokens.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_replace,
    split,
    trim,
    try_element_at,
    when,
)

from vigilake.functions.time import DAY, micros_between
from vigilake.operators.skew import Lookup, with_group_totals
from vigilake.sources.scratch import materialize

WILDCARD = "<*>"

# Maps each placeholder to a regex for the whole tokens it replaces.
_PLACEHOLDER_PATTERNS = {
    "<ip>": r"\d{1,3}(?:\.\d{1,3}){3}|(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{1,4}",
    "<num>": r"-?\d+(?:\.\d+)?",
    "<hex>": r"[0-9a-fA-F]{16,}",
}
_MIN_WORD_SHARE = 0.1

# First tokens are variable if at least this many distinct ones share a second token, as in "<user> logged out".
_MIN_DISTINCT_FIRST_WORDS = 8

# The position after a token is variable if at least this many distinct rare tokens occur between it and the same
# following token.
_MIN_SLOT_VALUES = 4


def _normalize_message(message: Column) -> Column:
    """Collapse whitespace and replace IP addresses, numbers and hexadecimal strings with placeholders."""
    normalized = trim(regexp_replace(message, r"\s+", " "))
    for placeholder, pattern in _PLACEHOLDER_PATTERNS.items():
        normalized = regexp_replace(
            normalized, rf"(?<![\w.:])(?:{pattern})(?![\w:]|\.\w)", placeholder
        )
    return normalized


def _with_family(normalized_df: DataFrame) -> DataFrame:
    tokens = col("words")
    tokenized_df = normalized_df.withColumn("words", split("wording", " "))
    second_token_df = tokenized_df.withColumn(
        "second", coalesce(get(tokens, 1), lit(""))
    )
    counts_df = with_group_totals(
        second_token_df,
        ["second"],
        ["wording"],
        count_distinct(tokens[0]).alias("openers"),
    )
    is_first_variable = (col("openers") >= _MIN_DISTINCT_FIRST_WORDS) & ~col(
        "second"
    ).isin("", *_PLACEHOLDER_PATTERNS)
    return counts_df.withColumn(
        "family", when(is_first_variable, col("second")).otherwise(tokens[0])
    )


def _find_constant_words(messages_df: DataFrame) -> DataFrame:
    """Return each family's constant tokens. The frequency threshold caps them at ten times the mean token count."""
    tokens_df = messages_df.select(
        "family", explode(array_distinct("words")).alias("word")
    )
    token_counts_df = tokens_df.groupBy("family", "word").count()
    # The family's key token appears in all of its messages, so the maximum count is the family size.
    token_stats_df = with_group_totals(
        token_counts_df, ["family"], ["word"], F.max("count").alias("wordings")
    )
    min_count = greatest(col("wordings") * _MIN_WORD_SHARE, least("wordings", lit(2)))
    return (
        token_stats_df.filter(col("count") >= min_count)
        .groupBy("family")
        .agg(collect_set("word").alias("fixed"))
    )


def _find_variable_cues(messages_df: DataFrame) -> DataFrame:
    """Return each normalized message's `cues`: the tokens that precede a variable position in its family.

    The empty string represents the start of the message.
    """
    tokens_df = messages_df.select("*", posexplode("words").alias("place", "word"))
    prev_token, next_token = (
        coalesce(get("words", col("place") + offset), lit("")) for offset in (-1, 1)
    )
    rare_df = tokens_df.filter(~array_contains("fixed", col("word"))).withColumns(
        {"cue": prev_token, "next": next_token}
    )
    slots_df = rare_df.groupBy("family", "cue", "next").agg(
        count_distinct("word").alias("fillers")
    )
    variable_slots_df = materialize(
        slots_df.filter(col("fillers") >= _MIN_SLOT_VALUES)
        .select("family", "cue")
        .distinct()
    )
    cues_df = Lookup(variable_slots_df, ["family", "cue"]).join(
        rare_df.select("family", "cue", "wording"), "left_semi"
    )
    return cues_df.groupBy("wording").agg(collect_set("cue").alias("cues"))


def _mask_rare_words() -> Column:
    """Replace each run of rare tokens that starts at a variable position with a single wildcard."""

    def append_token(acc: Column, token: Column) -> Column:
        prev_token = coalesce(try_element_at(acc, lit(-1)), lit(""))
        return (
            when(array_contains("fixed", token), array_append(acc, token))
            .when(prev_token == WILDCARD, acc)
            .otherwise(
                array_append(
                    acc,
                    when(array_contains("cues", prev_token), WILDCARD).otherwise(token),
                )
            )
        )

    return aggregate("words", array().cast("array<string>"), append_token)


def extract_message_templates(
    silver_df: DataFrame, column: str = "message", rare_threshold: float = 0.001
) -> DataFrame:
    """Return one row per template in a text column, with its message count, share, example and first/last seen times.

    `is_rare` flags templates whose share of all messages is below `rare_threshold`. `is_new` flags those first
    seen within a day of the latest message.
    """
    messages_df = silver_df.filter(col(column).isNotNull())
    message_stats_df = messages_df.groupBy(col(column).alias("example")).agg(
        count("*").alias("messages"),
        F.min("kafka_timestamp").alias("first_seen"),
        F.max("kafka_timestamp").alias("last_seen"),
    )
    aggs = [
        F.sum("messages").alias("messages"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("example").alias("example"),
    ]
    normalized_df = materialize(
        message_stats_df.groupBy(
            _normalize_message(col("example")).alias("wording")
        ).agg(*aggs)
    )
    families_df = materialize(_with_family(normalized_df))
    with_constants_df = Lookup(
        materialize(_find_constant_words(families_df)), ["family"]
    ).join(families_df)

    template = array_join(_mask_rare_words(), " ").alias("template")
    with_cues_df = with_constants_df.join(
        _find_variable_cues(with_constants_df), "wording", "left"
    )
    templates_df = with_cues_df.groupBy(template).agg(
        *aggs, count("*").alias("wordings")
    )
    share = col("messages") / normalized_df.agg(F.sum("messages")).scalar()
    age = micros_between("first_seen", normalized_df.agg(F.max("last_seen")).scalar())
    return templates_df.select(
        "template",
        "messages",
        share.alias("share"),
        "wordings",
        "first_seen",
        "last_seen",
        "example",
        (share < rare_threshold).alias("is_rare"),
        (age < DAY).alias("is_new"),
    )
