"""Vectorised hashing of words and of every run of k symbols in a batch of texts.

A run's hash is a polynomial modulo 2**64 over its symbols, read off one
prefix sum, so any run costs one subtraction and one product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 20

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, pow(BASE, -1, 2 ** 64))):
            table = np.full(2 * n, base, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers[0][:n], _powers[1][:n]


class Runs:
    """Hashes of runs ``symbols[start:end]``."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        up, self.down = _power_tables(n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(symbols * up[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))

    def every(self, length: int) -> np.ndarray:
        """The hash of the run of ``length`` symbols at each position that has one."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:n]) * self.down[:n] + np.uint64(length))


def chunks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of about a megabyte, so that work arrays stay small."""
    start = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > CHUNK_BYTES:
            yield start, i
            start, total = i, 0
        total += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def split_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of several texts: hash, start and end in the texts joined by a line feed, and the
    number of words up to the end of each text."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    word = ~IS_SPACE[data]
    edge = np.flatnonzero(np.diff(word, prepend=False))
    start, end = edge[::2], edge[1::2]
    hashes = Runs(BYTE_SYMBOLS[data]).of(start, end)
    text_end = np.cumsum([len(t) + 1 for t in texts])
    return hashes, start, end, np.searchsorted(start, text_end)


def encode(texts: list[str | None]) -> list[bytes]:
    return [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
