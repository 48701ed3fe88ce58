"""Word hashes of many texts at once, as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of a batch that is worked on at once; a longer text is a batch of its own.
BATCH_BYTES = 4_000_000

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_BYTES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64, 256, np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``BATCH_BYTES``."""
    for batch in batches:
        step = max(1, int(batch.num_rows * BATCH_BYTES / max(batch.nbytes, 1)))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts as bytes; null is empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def hashed_words(texts: list[bytes], fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of ``texts`` in order, and where each text's words begin (with the end).

    Words are separated by space and the bytes 9 to 13; ``fold_case`` lower-cases A-Z.
    """
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    space = _SPACES[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    size = 1 << int(len(data)).bit_length()
    sums = _BYTES[_LOWER[data] if fold_case else data]
    sums *= _powers(_BASE, size)[: len(data)]
    np.cumsum(sums, out=sums)
    words = mixed((sums[ends - 1] - sums[starts - 1]) * _powers(_INVERSE, size)[starts])
    offsets = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return words, np.searchsorted(starts, offsets)


def runs(words: np.ndarray, k: int) -> np.ndarray:
    """The hash of ``k`` words from each word on; texts aren't told apart, the last ``k - 1`` are missing."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for j in range(1, k):
        out *= np.uint64(_BASE)
        out += words[j: n + j]
    return mixed(out)


def inside(bounds: np.ndarray, k: int) -> np.ndarray:
    """Whether ``k`` words from each word on lie in one text; as long as ``runs`` of ``k`` words."""
    n = max(int(bounds[-1]) - k + 1, 0)
    left = np.repeat(bounds[1:], np.diff(bounds))[:n] - np.arange(n)
    return left >= k
