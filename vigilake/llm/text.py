"""Vectorized text analysis: character classification, word hashing and text quality statistics."""

import sys
from collections.abc import Sequence
from functools import cache, cached_property

import numpy as np
from pyspark.sql import Column, SparkSession
from xxhash import xxh3_64_intdigest

from vigilake.llm.frames import sanitize_text
from vigilake.llm.workers import apply_text_udf

OTHER, SPACE, DIGIT, SYMBOL, PUNCTUATION, LETTER, CAPITAL = _KINDS = range(7)

# Whitespace that delimits words, symbols typical of markup and spam, and prose punctuation.
_CHARS_BY_CLASS = {SPACE: " \t\n\v\f\r", SYMBOL: "#*$%&|<>", PUNCTUATION: ".,;:!?"}

# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table from code point to character class. Classes >= `LETTER` are Unicode letters."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    classes = np.where(
        np.strings.isalpha(characters), LETTER + np.strings.isupper(characters), OTHER
    ).astype(np.uint8)
    classes[np.strings.isdecimal(characters)] = DIGIT
    for char_class, members in _CHARS_BY_CLASS.items():
        classes[code_points(members)] = char_class
    return classes


def hash_words(utf8: bytes) -> np.ndarray:
    """Split on ASCII whitespace and return a 64-bit hash of each word."""
    words = utf8.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of each word n-gram."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(n):
        hashes = (hashes ^ word_hashes[offset : offset + num_ngrams]) * _HASH_MULTIPLIER
        hashes ^= hashes >> 29
    return hashes


def _safe_ratio(numerator: int, denominator: int) -> float:
    return numerator / denominator if denominator else 0.0


class TextProfile:
    """Lazily computed statistics for a text. Ratios with a zero denominator are 0."""

    COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    RATIOS = (
        "mean_word_length",
        "words_per_line",
        "symbols_per_word",
        "punctuation_per_word",
        "letter_share",
        "capital_share",
        "digit_share",
        "dup_line_share",
        "ended_line_share",
        "repeat_word_share",
        "distinct_word_share",
        "top_word_share",
    )

    def __init__(self, text: str):
        self.text = text

    def values(self, names: Sequence[str]) -> tuple:
        return tuple(getattr(self, name) for name in names)

    @classmethod
    def fields(cls, names: Sequence[str]) -> list[str]:
        """Return the DDL column definitions for the named statistics."""
        if unknown := set(names) - {*cls.COUNTS, *cls.RATIOS}:
            raise ValueError(f"unknown statistics: {sorted(unknown)}")
        return [
            f"{name} {'bigint' if name in cls.COUNTS else 'double'}" for name in names
        ]

    @cached_property
    def _characters(self) -> list[int]:
        return np.bincount(
            character_kinds().take(code_points(self.text)), minlength=len(_KINDS)
        ).tolist()

    @cached_property
    def _words(self) -> np.ndarray:
        return hash_words(self.text.encode())

    @cached_property
    def _word_frequencies(self) -> np.ndarray:
        return np.unique(self._words, return_counts=True)[1]

    @cached_property
    def _lines(self) -> list[bytes]:
        return [line for line in self.text.encode().split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self._words)

    @property
    def word_chars(self) -> int:
        return len(self.text) - self._characters[SPACE]

    @property
    def n_symbols(self) -> int:
        return self._characters[SYMBOL]

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of non-blank lines that duplicate an earlier line."""
        return len(self._lines) - len(set(self._lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by any occurrence of a repeated trigram."""
        trigrams = hash_ngrams(self._words, 3)
        order = np.argsort(trigrams)
        duplicates = np.flatnonzero(np.diff(trigrams[order]) == 0)
        starts = order[np.concatenate([duplicates, duplicates + 1])]
        covered = np.zeros(self.n_words, bool)
        covered[starts[:, None] + np.arange(3)] = True
        return int(np.count_nonzero(covered))

    @property
    def mean_word_length(self) -> float:
        return _safe_ratio(self.word_chars, self.n_words)

    @property
    def words_per_line(self) -> float:
        return _safe_ratio(self.n_words, len(self._lines))

    @property
    def symbols_per_word(self) -> float:
        return _safe_ratio(self.n_symbols, self.n_words)

    @property
    def punctuation_per_word(self) -> float:
        return _safe_ratio(self._characters[PUNCTUATION], self.n_words)

    @property
    def letter_share(self) -> float:
        return _safe_ratio(sum(self._characters[LETTER:]), self.word_chars)

    @property
    def capital_share(self) -> float:
        return _safe_ratio(self._characters[CAPITAL], sum(self._characters[LETTER:]))

    @property
    def digit_share(self) -> float:
        return _safe_ratio(self._characters[DIGIT], self.word_chars)

    @property
    def dup_line_share(self) -> float:
        return _safe_ratio(self.n_dup_lines, len(self._lines))

    @property
    def ended_line_share(self) -> float:
        """The fraction of non-blank lines that end in terminal punctuation or a double quote."""
        return _safe_ratio(
            sum(line.rstrip()[-1] in b'.!?"' for line in self._lines), len(self._lines)
        )

    @property
    def repeat_word_share(self) -> float:
        return _safe_ratio(self.n_repeat_words, self.n_words)

    @property
    def distinct_word_share(self) -> float:
        return _safe_ratio(len(self._word_frequencies), self.n_words)

    @property
    def top_word_share(self) -> float:
        return _safe_ratio(int(self._word_frequencies.max(initial=0)), self.n_words)


def text_statistics(spark: SparkSession, names: Sequence[str]) -> Column:
    """Return a struct of the named statistics for the `text` column."""
    schema_ddl = ", ".join(TextProfile.fields(names))
    return apply_text_udf(
        spark, lambda text: TextProfile(text).values(names), schema_ddl, sanitize_text()
    )
