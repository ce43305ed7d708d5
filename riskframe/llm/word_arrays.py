"""Words of a batch of texts as NumPy arrays: where they start and end, and 64-bit hashes.

A text column arrives as one byte buffer per Arrow batch.  Splitting and hashing the whole
buffer at once costs a few array passes instead of one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes of words made of digits, letters and anything beyond ASCII.
ALPHANUMERIC = bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
UNSPACED = bytes(b for b in range(256) if b not in SPACES)

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BLOCK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _FACTOR)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_FACTOR, 2 * _BLOCK), _powers(_INVERSE, 2 * _BLOCK)


@dataclass
class Words:
    """``data`` holds the texts' bytes end to end; word ``i`` is ``data[starts[i]:ends[i]]``.

    The words of text ``t`` are those from ``firsts[t]`` up to ``firsts[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def text_of(self) -> np.ndarray:
        """For every word the number of its text."""
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word, equal for equal bytes wherever they stand."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        i = 0
        while i < len(out):
            low = int(self.starts[i])
            j = max(i + 1, int(np.searchsorted(self.ends, low + _BLOCK, side="right")))
            size = int(self.ends[j - 1]) - low
            up, down = (_UP, _DOWN) if size < len(_UP) else (_powers(_FACTOR, size + 1), _powers(_INVERSE, size + 1))
            sums = np.zeros(size + 1, dtype=np.uint64)
            np.cumsum(_VALUES[self.data[low : low + size]] * up[:size], out=sums[1:])
            start, end = self.starts[i:j] - low, self.ends[i:j] - low
            out[i:j] = mix((sums[end] - sums[start]) * down[start])
            i = j
        return out


def split_words(texts: pa.Array, word_bytes: bytes = UNSPACED, lower: bool = False) -> Words:
    """Splits a string column (null counts as empty) into maximal runs of ``word_bytes``.

    ``lower`` turns A–Z into a–z first.  All separators are ASCII, so working on bytes gives the
    same words as working on characters.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    values = texts.buffers()[2]
    whole = np.frombuffer(values, dtype=np.uint8) if values is not None else np.empty(0, dtype=np.uint8)
    data, offsets = whole[offsets[0] : offsets[-1]], offsets - offsets[0]
    if lower:
        table = np.arange(256, dtype=np.uint8)
        table[65:91] += 32
        data = table[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    is_word = np.zeros(256, dtype=bool)
    is_word[list(word_bytes)] = True
    inside[:-1] = is_word[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[offsets] = inside[offsets]
    ends[:-1] &= ~inside[1:]
    lasts = offsets[offsets > 0] - 1
    ends[lasts] = inside[lasts]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def _unspaced(code: np.ndarray) -> np.ndarray:
    """Characters of scripts written without spaces: Thai to Tibetan, Burmese, Khmer, kana and ideographs."""
    ranges = ((0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FF), (0x31F0, 0x31FF),
              (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF))
    return np.logical_or.reduce([(code >= low) & (code <= high) for low, high in ranges])


def _wide_marks(code: np.ndarray) -> np.ndarray:
    """Punctuation of those scripts."""
    ranges = ((0x3000, 0x3004), (0x3008, 0x303F), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65))
    return np.logical_or.reduce([(code >= low) & (code <= high) for low, high in ranges]) | (code == 0x30FB)


def cut_unspaced(words: Words, pairs: bool = False) -> Words:
    """Cuts script without spaces into its characters, or into overlapping ``pairs`` of them.

    A character without a neighbour stays alone.  Punctuation of such script separates; other words stay whole.
    """
    at = np.flatnonzero(words.data >= 0xE0)
    if not len(at) or not len(words.starts):
        return words
    bytes_ = [words.data[np.minimum(at + k, len(words.data) - 1)].astype(np.int64) & 63 for k in range(4)]
    width = np.where(words.data[at] >= 0xF0, 4, 3)
    code = ((bytes_[0] & 15) << 12) | (bytes_[1] << 6) | bytes_[2]
    code = np.where(width == 4, ((bytes_[0] & 7) << 18) | (bytes_[1] << 12) | (bytes_[2] << 6) | bytes_[3], code)
    word = np.searchsorted(words.starts, at, side="right") - 1
    mark = _wide_marks(code)
    cuts = (mark | _unspaced(code)) & (at + width <= words.ends[word])
    low, high, word, letter = at[cuts], (at + width)[cuts], word[cuts], ~mark[cuts]
    if not len(low):
        return words
    first = np.diff(word, prepend=-1) > 0
    last = np.append(first[1:], True)
    before = np.where(first, words.starts[word], np.append(0, high[:-1]))
    whole = np.ones(len(words.starts), dtype=bool)
    whole[word] = False
    joined = np.append(letter[:-1] & letter[1:] & (high[:-1] == low[1:]) & ~first[1:], False)
    ends = np.where(joined, np.append(high[1:], 0), high) if pairs else high
    alone = letter & (joined | ~np.append(False, joined[:-1])) if pairs else letter
    starts = np.concatenate([words.starts[whole], before, high[last], low[alone]])
    ends = np.concatenate([words.ends[whole], low, words.ends[word[last]], ends[alone]])
    owner = np.concatenate([np.flatnonzero(whole), word, word[last], word[alone]])
    order = np.argsort(starts, kind="stable")
    order = order[ends[order] > starts[order]]
    return Words(words.data, starts[order], ends[order], np.searchsorted(owner[order], words.firsts))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, by its first word; runs may cross texts."""
    if len(words) < size:
        return np.empty(0, dtype=np.uint64)
    out, have, left, power = None, 0, size, words
    span, factor = 1, int(_FACTOR) | 1
    while left:
        if left & 1:
            if out is None:
                out, have = power, span
            else:
                n = len(words) - have - span + 1
                out = out[:n] * np.uint64(pow(factor, span, 1 << 64)) + power[have : have + n]
                have += span
        left >>= 1
        if left:
            n = len(words) - 2 * span + 1
            power = power[:n] * np.uint64(pow(factor, span, 1 << 64)) + power[span : span + n]
            span *= 2
    return mix(out + np.uint64(size))


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that one holds about ``size`` bytes of ``column``, or a single longer text."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column).cast(pa.large_binary())).fill_null(0).to_numpy()
        block = np.cumsum(lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows] if batch.num_rows else []
        for low, high in zip(cuts, cuts[1:]):
            yield batch.slice(low, high - low)
