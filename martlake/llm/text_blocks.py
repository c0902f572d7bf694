"""Many texts as one numpy array of code points.

Python-side operators work on blocks of about a million characters, so their
memory follows the longest single text and not the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

BLOCK_CHARS = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
_ASCII_WORD = np.array([chr(c).isalnum() for c in range(128)])


def text_blocks(texts: list[str | None], pad: int = 1,
                block_chars: int = BLOCK_CHARS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks ``(first, last, codes, starts)`` of lower-cased ``texts[first:last]``.

    ``codes`` holds the code points, each text followed by ``pad`` line feeds,
    and ``starts`` the offset of each text.  NULL counts as empty.
    """
    first, size, held = 0, 0, []
    for i, text in enumerate(texts):
        held.append((text or "").lower())
        size += len(held[-1]) + pad
        if size >= block_chars or i == len(texts) - 1:
            codes = np.frombuffer(("\n" * pad).join([*held, ""]).encode("utf-32-le"), "<u4")
            starts = np.cumsum([0, *(len(t) + pad for t in held[:-1])])
            yield first, i + 1, codes, starts
            first, size, held = i + 1, 0, []


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class WordHashes:
    """64-bit hashes of all words of a block and of their prefixes.

    A word is a run of letters and digits; every character beyond ASCII counts
    as a letter.  Running sums of a polynomial make each hash one subtraction,
    whatever the length of the word.
    """

    def __init__(self, codes: np.ndarray):
        inside = codes >= 128
        inside |= _ASCII_WORD[np.minimum(codes, 127)]
        edges = np.flatnonzero(np.diff(np.concatenate(([0], inside.view(np.int8), [0]))))
        self.starts, self.ends = edges[::2], edges[1::2]
        size = 1 << max(20, int(len(codes)).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[:len(codes)], out=self._sums[1:])

    def upto(self, length: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Positions (into ``starts``) and hashes of the first ``length``
        characters of the words longer than that, or of all whole words."""
        if length is None:
            which, starts, ends = np.arange(len(self.starts)), self.starts, self.ends
        else:
            which = np.flatnonzero(self.ends - self.starts > length)
            starts = self.starts[which]
            ends = starts + length
        value = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        return which, (value ^ (value >> np.uint64(32))) * _MIX
