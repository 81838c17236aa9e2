"""Exact token counts, updated incrementally after edits without re-encoding whole documents.

Each document has a segment tree whose leaves are short runs of pre-tokens and whose nodes store the character and
token counts of their subtrees. An edit locates the affected leaves by character offset, re-encodes only those, and
updates their ancestors. The trees are ordinary columns, so they can be persisted between rounds of editing.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    split,
    struct,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from vigilake.functions.columns import evaluate_once
from vigilake.llm.frames import unique_column_name, sanitize_text, with_struct_fields
from vigilake.llm.tokenizer import (
    default_tokenizer_path,
    encoder,
    split_words,
    split_text,
)
from vigilake.llm.workers import lengths_to_offsets, ship_package, rebatch_by_text_size

WORDS_PER_LEAF = 16

_EDITS_SCHEMA = "array<struct<start bigint, length bigint, replacement string>>"
_TREE_SCHEMA = "n_tokens bigint, tree_chars array<int>, tree_tokens array<int>"


def build_segment_tree(leaves: Sequence[int]) -> np.ndarray:
    """Build a sum tree over `leaves`, padded to a power of two. The root is node 1; n has children 2n and 2n + 1."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = np.zeros(2 * width, np.int32)
    sums[width : width + len(leaves)] = leaves
    while width > 1:
        sums[width // 2 : width] = (
            sums[width : 2 * width : 2] + sums[width + 1 : 2 * width : 2]
        )
        width //= 2
    return sums


class TokenTree:
    """An editable text with `chars` and `tokens` segment trees. `encode` maps a text segment to token ids."""

    def __init__(
        self,
        text: str,
        chars: list[int],
        tokens: list[int],
        encode: Callable[[str], list[int]],
    ):
        self.chars = chars
        self.tokens = tokens
        self._encode = encode
        self._leaves = [
            text[start:end]
            for start, end in pairwise(
                lengths_to_offsets(chars[len(chars) // 2 :]).tolist()
            )
        ]

    @property
    def text(self) -> str:
        return "".join(self._leaves)

    def edit(self, start: int, length: int, replacement: str) -> None:
        """Replace the given character range, clipped to the bounds of the text."""
        start, end = (
            min(max(position, 0), self.chars[1])
            for position in (start, start + max(length, 0))
        )
        # A leaf boundary depends on the characters on both sides, so extend the range by one at each end.
        (first, offset), (last, _) = self._leaf_at(start - 1), self._leaf_at(end)
        segment = "".join(self._leaves[first : last + 1])
        words = split_text(
            segment[: start - offset] + replacement + segment[end - offset :]
        )
        num_leaves = last + 1 - first
        if len(words) > 4 * WORDS_PER_LEAF * num_leaves:
            self._add_leaves(
                after=last, count=len(words) // WORDS_PER_LEAF - num_leaves
            )
            num_leaves = len(words) // WORDS_PER_LEAF
        for i in range(num_leaves):
            self._set(
                first + i,
                "".join(
                    words[
                        len(words)
                        * i
                        // num_leaves : len(words)
                        * (i + 1)
                        // num_leaves
                    ]
                ),
            )

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character nearest to `position`."""
        position = min(max(position, 0), self.chars[1] - 1)
        node = 1
        offset = 0
        while node < len(self._leaves):
            node *= 2
            if position >= offset + self.chars[node]:
                node, offset = node + 1, offset + self.chars[node]
        return node - len(self._leaves), offset

    def _set(self, leaf: int, text: str) -> None:
        node, self._leaves[leaf] = len(self._leaves) + leaf, text
        char_delta = len(text) - self.chars[node]
        token_delta = len(self._encode(text)) - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def _add_leaves(self, after: int, count: int) -> None:
        """Add empty leaves for a long insertion. Existing leaves keep their counts, so nothing is re-encoded."""
        leaves = list(zip(self._leaves, self.tokens[len(self._leaves) :]))
        trailing_leaves = [
            (text, tokens) for text, tokens in leaves[after + 1 :] if text
        ]
        texts, tokens = zip(*leaves[: after + 1], *[("", 0)] * count, *trailing_leaves)
        self.chars, self.tokens = (
            build_segment_tree(list(map(len, texts))).tolist(),
            build_segment_tree(tokens).tolist(),
        )
        self._leaves = [*texts, *[""] * (len(self.chars) // 2 - len(texts))]


def _build_token_trees(
    texts: pa.Array, tokenizer_path: str
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    words = split_words(texts)
    *_, token_counts = encoder(tokenizer_path).encode_words(words.distinct)
    char_offsets, token_offsets = (
        lengths_to_offsets(lengths[words.codes])
        for lengths in (pc.utf8_length(words.distinct).to_numpy(), token_counts)
    )
    for start, end in pairwise(words.first.tolist()):
        bounds = np.minimum(np.arange(start, end + WORDS_PER_LEAF, WORDS_PER_LEAF), end)
        yield token_offsets[end] - token_offsets[start], build_segment_tree(
            np.diff(char_offsets[bounds])
        ), build_segment_tree(np.diff(token_offsets[bounds]))


def with_token_trees(
    docs_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Add `n_tokens` and the segment trees `tree_chars` and `tree_tokens`, using a byte-level BPE tokenizer file.

    Null and empty texts have 0 tokens. Texts are never truncated. Duplicates are kept; empty input returns no rows.
    """
    ship_package(docs_df.sparkSession)
    tokenizer_path, schema = (
        tokenizer_path or default_tokenizer_path(),
        DataType.fromDDL(_TREE_SCHEMA),
    )
    arrow_type = to_arrow_type(schema)

    def build_trees(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_text_size([pa.record_batch({"text": texts})])
        return pa.array(
            [
                tree
                for batch in batches
                for tree in _build_token_trees(batch["text"], tokenizer_path)
            ],
            arrow_type,
        )

    return with_struct_fields(docs_df, arrow_udf(build_trees, schema)(sanitize_text()))


def apply_edits(
    docs_df: DataFrame,
    edits: Column,
    tokenizer_path: str | None = None,
    relative: bool = False,
) -> DataFrame:
    """Edit the output of `with_token_trees`, updating `text`, `n_tokens` and the trees. Use the same tokenizer.

    `edits` is an array of (`start`, `length`, `replacement`) with zero-based character offsets. Edits apply
    sequentially, each to the result of the previous one, so they may overlap. With `relative`, each start is an
    offset from the end of the previous replacement. Adds `n_edits` and `encoded_chars`, the number of characters
    re-encoded. The texts and trees of rows without edits never leave the JVM.

    Ranges are clipped to the text. A null length inserts and a null replacement deletes; a null array, edit or
    start is a no-op. A null text is treated as empty and stays null unless something is inserted. A tree that is
    null or does not match its text's length is rebuilt. Duplicates are kept; empty input returns no rows.
    """
    ship_package(docs_df.sparkSession)
    tokenizer_path = tokenizer_path or default_tokenizer_path()
    schema = DataType.fromDDL(
        f"text string, {_TREE_SCHEMA}, n_edits bigint, encoded_chars bigint"
    )
    arrow_type = to_arrow_type(schema)

    def edit_row(
        text: str | None,
        chars: list[int] | None,
        tokens: list[int] | None,
        row_edits: list,
    ) -> tuple:
        encoded_lengths = []

        def encode(segment: str) -> list[int]:
            encoded_lengths.append(len(segment))
            return encoder(tokenizer_path).encode_text(segment)

        if chars and tokens and chars[1] == len(text or ""):
            tree = TokenTree(text or "", chars, tokens, encode)
        else:
            tree = TokenTree("", [0, 0], [0, 0], encode)
            tree.edit(0, 0, text or "")
        valid_edits = [edit for edit in row_edits if edit and edit["start"] is not None]
        base_offset = 0
        for edit in valid_edits:
            start = base_offset + edit["start"]
            replacement = edit["replacement"] or ""
            tree.edit(start, edit["length"] or 0, replacement)
            base_offset = start + len(replacement) if relative else 0
        new_text = tree.text if text is not None or tree.chars[1] else None
        return (
            new_text,
            tree.tokens[1],
            tree.chars,
            tree.tokens,
            len(valid_edits),
            sum(encoded_lengths),
        )

    def to_list(tree: pa.ListScalar) -> list[int] | None:
        return tree.values.to_numpy().tolist() if tree.is_valid else None

    def edit_batch(
        texts: pa.Array, chars: pa.Array, tokens: pa.Array, batch_edits: pa.Array
    ) -> pa.Array:
        rows = zip(
            (text.as_py() for text in texts),
            map(to_list, chars),
            map(to_list, tokens),
            batch_edits.to_pylist(),
        )
        return pa.array(
            [None if row[-1] is None else edit_row(*row) for row in rows], arrow_type
        )

    edits_col = unique_column_name(docs_df, "_work")
    state_cols = (make_valid_utf8("text"), col("tree_chars"), col("tree_tokens"))
    total_chars, total_tokens = (get(tree, 1) for tree in state_cols[1:])
    is_tree_valid = (
        total_chars.eqNullSafe(F.length(sanitize_text())) & total_tokens.isNotNull()
    )
    with_edits_df = docs_df.withColumn(
        edits_col,
        evaluate_once(coalesce(edits.cast(_EDITS_SCHEMA), array().cast(_EDITS_SCHEMA))),
    )
    pending_df = with_edits_df.withColumn(
        edits_col,
        evaluate_once(when((size(edits_col) > 0) | ~is_tree_valid, col(edits_col))),
    )
    updated = arrow_udf(edit_batch, schema)(
        *[when(isnotnull(edits_col), column) for column in state_cols], edits_col
    )
    unchanged = struct(
        state_cols[0], total_tokens, *state_cols[1:], lit(0), lit(0)
    ).cast(schema)
    return with_struct_fields(pending_df, coalesce(updated, unchanged)).drop(edits_col)


def replace_matches(
    docs_df: DataFrame,
    pattern: str,
    replacement: str,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Replace every regex match in `text` using `apply_edits`. `pattern` must not match the empty string."""

    def build_edit(gap: Column, match: Column) -> Column:
        return when(
            match.isNotNull(), struct(F.length(gap), F.length(match), lit(replacement))
        )

    text = sanitize_text()
    edits = zip_with(
        split(text, pattern), regexp_extract_all(text, lit(pattern), 0), build_edit
    )
    return apply_edits(
        docs_df, when(text.rlike(pattern), edits), tokenizer_path, relative=True
    )
