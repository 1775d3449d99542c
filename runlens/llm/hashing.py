"""Hashes of words and of windows over sequences, computed for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_U64 = np.uint64
#: Odd multipliers of the window hashes; two of them together give 128 bits.
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit numbers evenly; another seed gives an independent spread."""
    x = x + _U64((seed * 0x632BE59BD9B4E019 + 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


class Powers:
    """Powers of an odd number and of its inverse, modulo 2^64."""

    def __init__(self, base: int) -> None:
        self.base, self.up, self.down = base, np.ones(1, _U64), np.ones(1, _U64)

    def reach(self, n: int) -> None:
        if len(self.up) <= n:
            n = max(n + 1, 2 * len(self.up))
            self.up, self.down = (np.full(n, b % 2**64, _U64) for b in (self.base, pow(self.base, -1, 2**64)))
            self.up[0] = self.down[0] = 1
            np.cumprod(self.up, out=self.up)
            np.cumprod(self.down, out=self.down)


class WindowHash:
    """Hash of any stretch of a sequence, from sums that are computed once."""

    def __init__(self, values: np.ndarray, powers: Powers) -> None:
        powers.reach(len(values) + 1)
        self.powers = powers
        self.sums = np.concatenate([np.zeros(1, _U64), np.cumsum(values * powers.up[: len(values)], dtype=_U64)])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.powers.down[starts]

    def all(self, size: int) -> np.ndarray:
        """Hash of every window of ``size`` values."""
        if len(self.sums) <= size:
            return np.empty(0, _U64)
        return (self.sums[size:] - self.sums[:-size]) * self.powers.down[: len(self.sums) - size]


class WordHasher:
    """Words of texts as 64-bit hashes; words are cut at ASCII white space only.

    All bytes of a block are hashed at once, so a word costs the same whether it was met before or not.
    """

    #: Bytes hashed at once, which keeps the sums in the processor's cache; a longer word is hashed whole.
    STRETCH = 1 << 17

    def __init__(self, lower: bool) -> None:
        byte = np.arange(256)
        capital = lower & (byte >= ord("A")) & (byte <= ord("Z"))
        self.values = mixed((byte + 32 * capital).astype(_U64), 5)
        self.inside = ~np.isin(byte, list(b" \t\n\v\f\r"))
        self.powers = Powers(BASES[1])

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in a row, and where each text begins and the last one ends."""
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        _, offsets, data = texts.buffers()
        cuts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data, cuts = np.frombuffer(data or b"", np.uint8)[cuts[0] : cuts[-1]], cuts - cuts[0]
        inside = self.inside[data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        # a word ends with its text, even where the next text goes on without a space
        between = cuts[(cuts > 0) & (cuts < len(data))]
        begins[between], stops[between - 1] = inside[between], inside[between - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        hashes, pieces = [np.empty(0, _U64)], np.flatnonzero(np.diff(starts // self.STRETCH)) + 1
        for first, last in zip(np.split(starts, pieces), np.split(ends, pieces)):
            if len(first):
                window = WindowHash(self.values[data[first[0] : last[-1]]], self.powers)
                hashes.append(window.between(first - first[0], last - first[0]))
        return mixed(np.concatenate(hashes)), np.searchsorted(starts, cuts)
