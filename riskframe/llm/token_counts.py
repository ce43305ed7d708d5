"""Token counts that follow edits without encoding whole documents again.

A text is cut into leaves of a few hundred characters, each starting where the tokenizer's split
pattern always starts a new piece: at a single space between a visible character and a letter, or where letters, digits
and other signs meet.  The
tokens of a text are then the sum over its leaves, however it goes on before or after.  A segment tree per document
holds the characters and tokens of its leaves and of every subtree.

An edit touches the leaves it overlaps and those whose starting pattern it could change, one
character to either side.  Only they are encoded again; the sums above them are updated.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabularies split texts into pieces.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 512
#: An apostrophe may belong to the letters behind it.
_CUT = regex.compile(
    r"(?<=\S) (?=\p{L})|(?<=\p{L})(?=[^\s\p{L}])|(?<=\p{N})(?=[^\s\p{N}])|(?<=[^\s\p{L}\p{N}'])(?=[\p{L}\p{N}])"
)
EDITS = "array<struct<start:bigint,removed:bigint,inserted:string>>"


@cache
def encoding(ranks_file: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file: a base64 token and its number per line."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def leaf_starts(text: str) -> list[int]:
    starts, at = [0], _CUT.search(text, LEAF_CHARS)
    while at:
        starts.append(at.start())
        at = _CUT.search(text, at.start() + LEAF_CHARS)
    return starts


class TokenTree:
    """Sums of characters (row 0) and tokens (row 1): node 1 is the whole text, node k has the children 2k and 2k + 1."""

    def __init__(self, sums: np.ndarray):
        self.sums, self.size = sums, sums.shape[1] // 2

    @classmethod
    def of(cls, text: str, tokens: tiktoken.Encoding) -> TokenTree:
        starts = leaf_starts(text)
        leaves = [text[a:b] for a, b in zip(starts, [*starts[1:], None])]
        tree = cls(np.zeros((2, 2 << max(0, len(leaves) - 1).bit_length()), dtype=np.int64))
        tree._put(0, [(len(leaf), len(tokens.encode_ordinary(leaf))) for leaf in leaves])
        return tree

    def _put(self, first: int, leaves: list[tuple[int, int]]) -> None:
        """Writes leaves and updates the sums above them."""
        low, high = self.size + first, self.size + first + len(leaves)
        self.sums[:, low:high] = np.array(leaves, dtype=np.int64).T
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            self.sums[:, low:high] = self.sums[:, 2 * low : 2 * high : 2] + self.sums[:, 2 * low + 1 : 2 * high : 2]

    def leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and the leaf's first character."""
        node, before = 1, 0
        while node < self.size:
            node *= 2
            if char - before >= self.sums[0, node] and self.sums[0, node + 1]:
                before += int(self.sums[0, node])
                node += 1
        return node - self.size, before

    def edit(self, text: str, start: int, removed: int, inserted: str, tokens: tiktoken.Encoding) -> tuple[str, int]:
        """Replaces ``removed`` characters from ``start``.  Returns the new text and how many characters were encoded."""
        start = min(max(start, 0), len(text))
        end = min(start + max(removed, 0), len(text))
        first, low = self.leaf_at(max(start - 2, 0))
        last, high = self.leaf_at(min(end + 1, max(len(text) - 1, 0)))
        high += int(self.sums[0, self.size + last])
        region = text[low:start] + inserted + text[end:high]
        starts = leaf_starts(region)
        room = last - first + 1
        if len(starts) > room:
            starts = [starts[k * len(starts) // room] for k in range(room)]
        leaves = [region[a:b] for a, b in zip(starts, [*starts[1:], None])]
        counted = [(len(leaf), len(tokens.encode_ordinary(leaf))) for leaf in leaves]
        self._put(first, [(0, 0)] * (room - len(counted)) + counted)
        return text[:start] + inserted + text[end:], len(region)


def _build(batches: Iterator[pa.RecordBatch], ranks_file: str) -> Iterator[pa.RecordBatch]:
    tokens = encoding(ranks_file)
    for batch in batches:
        trees = [TokenTree.of(text.as_py() or "", tokens).sums for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([int(t[1, 1]) for t in trees], pa.int64()), pa.array([t.tobytes() for t in trees], pa.binary())],
            [*batch.schema.names, "n_tokens", "tree"],
        )


def count_tokens(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """All columns of ``docs`` with ``n_tokens`` of its ``text`` and the ``tree`` that later edits need.

    Null and empty texts have no tokens.  Columns named ``n_tokens`` or ``tree`` are replaced.
    """
    docs = docs.drop("n_tokens", "tree")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(partial(_build, ranks_file=ranks_file or default_ranks()), f"{columns}, n_tokens long, tree binary")


def _apply(batches: Iterator[pa.RecordBatch], ranks_file: str) -> Iterator[pa.RecordBatch]:
    tokens = encoding(ranks_file)
    for batch in batches:
        rows = []
        for text, blob, edits in zip(*(batch.column(c) for c in ("text", "tree", "edits"))):
            text, encoded = text.as_py() or "", 0
            tree = TokenTree(np.frombuffer(blob.as_buffer(), dtype=np.int64).reshape(2, -1).copy())
            for edit in edits.as_py() or []:
                if edit and edit["start"] is not None:
                    text, n = tree.edit(text, edit["start"], edit["removed"] or 0, edit["inserted"] or "", tokens)
                    encoded += n
            rows.append((text, int(tree.sums[1, 1]), tree.sums.tobytes(), encoded))
        texts, counts, trees, encoded = zip(*rows) if rows else ((),) * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(trees, pa.binary()),
             pa.array(encoded, pa.int64())],
            ["doc_id", "text", "n_tokens", "tree", "encoded_chars"],
        )


def recount_edited(counted: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Applies ``edits`` to rows of :func:`count_tokens` and brings their counts up to date.

    ``edits`` is an array of (``start``, ``removed``, ``inserted``) in characters, applied in order, each to the
    text that the one before left; places beyond the text mean its end, and edits that are null or
    without a start change nothing.  Returns ``doc_id``, the new ``text``, ``n_tokens`` and ``tree``, and
    ``encoded_chars``, the characters that had to be encoded again.
    """
    rows = counted.select("doc_id", "text", "tree", F.col("edits").cast(EDITS).alias("edits"))
    return rows.mapInArrow(
        partial(_apply, ranks_file=ranks_file or default_ranks()), "doc_id long, text string, n_tokens long, tree binary, encoded_chars long"
    )
