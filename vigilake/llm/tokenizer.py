"""Batch tokenization with a byte-level BPE vocabulary, encoding each distinct word only once.

A byte-level BPE tokenizer first splits text into pre-tokens and never merges across them. Whitespace that follows
a non-whitespace character always starts a new pre-token, regardless of context. The segments between these
boundaries, called *words* here, can therefore be encoded independently.
"""

import json
import os
import re
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from vigilake.llm.workers import lengths_to_offsets

# The pre-tokenization regex used by byte-level BPE.
_PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Outside Latin, Greek, Cyrillic and punctuation, libraries on different Unicode versions may split differently.
_UNUSUAL_CHAR_PATTERN = r"[^\x00-\x{052F}\x{2000}-\x{206F}]"
_UNUSUAL_BYTES = 256
_SEPARATOR = chr(0xFFFF)

# Lookup tables: whether a byte can start a word, and whether it is never the last byte of a whitespace character.
_BEGINS_WORD = np.isin(np.arange(256), list(b" \t\n\r"))
_ENDS_WORD = ~np.isin(
    np.arange(256),
    [
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ],
)


def default_tokenizer_path() -> str:
    """Return the path of the 50k byte-level BPE vocabulary under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WordBatch(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text i consists of `distinct[codes[first[i] : first[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    first: np.ndarray


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a word, with a trailing True to mark the end of the data."""
    is_start = np.ones(len(data) + 1, bool)
    is_start[1:-1] = _BEGINS_WORD[data[1:]] & _ENDS_WORD[data[:-1]]
    return is_start


def split_text(text: str) -> list[str]:
    """Split a text into words that concatenate back to the original."""
    data = text.encode()
    word_offsets = np.flatnonzero(
        _word_start_mask(np.frombuffer(data, np.uint8))
    ).tolist()
    return [data[start:end].decode() for start, end in pairwise(word_offsets)]


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts into words without creating a Python object per word. `texts` must not contain nulls."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_start = _word_start_mask(data)
    is_start[offsets] = True
    word_offsets = np.flatnonzero(is_start)
    words = pa.Array.from_buffers(
        pa.large_string(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
    )
    encoded = words.dictionary_encode()
    return WordBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(word_offsets, offsets),
    )


def _decode_vocabulary(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Invert the byte-to-Unicode mapping, in which printable bytes map to themselves and the rest start at U+0100."""
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    unicode_to_byte = dict(enumerate(unprintable, start=256))
    return {
        token.translate(unicode_to_byte).encode("latin-1"): token_id
        for token, token_id in vocabulary.items()
    }


class Encoder:
    """Produces the same token ids as the `tokenizers` library for the file at `path`, without adding special tokens.

    Ordinary words go through `tiktoken`, which applies the same merges several times faster.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        config = json.loads(self._tokenizer.to_str())
        pre_tokenizer = config["pre_tokenizer"] or {}
        vocabulary = config["model"]["vocab"]
        settings = (
            config["model"]["type"],
            *map(pre_tokenizer.get, ("type", "use_regex", "add_prefix_space")),
            config["normalizer"],
        )
        if settings != ("BPE", "ByteLevel", True, False, None):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merge_ids = [vocabulary["".join(pair)] for pair in config["model"]["merges"]]
        if merge_ids != sorted(merge_ids):
            raise ValueError(f"the ids of {path} are not in the order of its merges")

        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self.ids_by_bytes = _decode_vocabulary(
            {
                token: token_id
                for token, token_id in vocabulary.items()
                if token not in added_tokens
            }
        )
        self._unusual = "|".join([_UNUSUAL_CHAR_PATTERN, *map(re.escape, added_tokens)])
        self._fast = tiktoken.Encoding(
            "words",
            pat_str=_PRE_TOKEN_PATTERN,
            mergeable_ranks=self.ids_by_bytes,
            special_tokens={_SEPARATOR: self.size},
        )

    def encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, along with each word's start offset in it and token count."""
        needs_fallback = pc.match_substring_regex(words, self._unusual).to_numpy(
            zero_copy_only=False
        )
        needs_fallback = needs_fallback | (
            pc.binary_length(words).to_numpy() > _UNUSUAL_BYTES
        )
        joined_words = _SEPARATOR.join(
            [*words.filter(~needs_fallback).to_numpy(zero_copy_only=False), ""]
        )
        ids = self._fast.encode_to_numpy(joined_words, allowed_special="all")
        if needs_fallback.any():
            fallback_ids = (
                np.array([*self.encode_text(word.as_py()), self.size], np.uint32)
                for word in words.filter(needs_fallback)
            )
            ids = np.concatenate([ids, *fallback_ids])
        separator_offsets = np.flatnonzero(ids == self.size)
        order = np.argsort(needs_fallback, kind="stable")
        ends = np.empty_like(separator_offsets)
        counts = np.empty_like(separator_offsets)
        ends[order], counts[order] = (
            separator_offsets,
            np.diff(separator_offsets, prepend=-1) - 1,
        )
        return ids, ends - counts, counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        words = split_words(texts)
        ids, starts, counts = self.encode_words(words.distinct)
        counts = counts[words.codes]
        offsets = lengths_to_offsets(counts)
        return (
            ids[
                np.repeat(starts[words.codes] - offsets[:-1], counts)
                + np.arange(offsets[-1])
            ],
            offsets[words.first],
        )


@cache
def encoder(path: str) -> Encoder:
    """Return this worker's cached encoder. The tokenizer file must exist at `path` on every executor."""
    return Encoder(path)
