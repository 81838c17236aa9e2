"""Small test corpora. All text is synthetic."""

import os
import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from vigilake.operators.frames import create_local_df

SYLLABLES = {
    "north": "th sk or und vik sten ald orm ry gr".split(),
    "south": "ma lo chi ne zio pa bel que ia fu".split(),
    "east": "ко ла ни ст ов ра ми ту же да".split(),
}

# Names of the operators' internal columns, plus one that differs only in case and one that needs quoting.
CONFLICTING_COLUMNS = (
    "_fields _document _block _salt _statistics _is_first _work document words weight size node bucket first "
    "batch digest partition label language number count Score a.b"
).split()


def generate_text(
    seed: int, num_words: int, language: str = "north", words_per_line: int = 60
) -> str:
    """Generate sentences of synthetic words. Different seeds produce unrelated texts."""
    rng, parts = random.Random(seed), []
    for position in range(1, num_words + 1):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        parts.append(
            word
            + (
                ".\n"
                if position % words_per_line == 0
                else ". " if rng.random() < 0.12 else " "
            )
        )
    return "".join(parts).rstrip(". \n") + "."


def make_near_duplicate(text: str, seed: int, num_changes: int) -> str:
    """Return a copy of `text` with `num_changes` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_changes):
        words[position] = f"z{rng.randrange(10**5)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Null, empty, blank and very long texts, a duplicate row, a duplicate id, null ids, and unusual characters.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\r\n"),
    (9004, "12 34 --- 56"),
    (9005, generate_text(9005, 40_000)),
    (9006, generate_text(9006, 70)),
    (9006, generate_text(9006, 70)),
    (9006, generate_text(9007, 70)),
    (None, generate_text(9008, 70)),
    (None, None),
    (9009, "x" * 20_000),
    (
        9010,
        f"İß{chr(0xA0)}日本語。 😀{chr(0x2028)} {chr(0x1C)}a\vb{chr(0)} <|endoftext|> it's {chr(0xFFFF)}",
    ),
]


def make_df(
    spark: SparkSession,
    rows: list[tuple],
    schema_ddl: str = "doc_id bigint, text string",
) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema_ddl)).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def assert_conflicting_columns_preserved(
    rows: list[dict], replaced: tuple[str, ...] = ()
) -> None:
    assert {
        row[name]
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in replaced
    } == {"mine"}


def get_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
