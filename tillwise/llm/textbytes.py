"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than space and the controls 0x09 to 0x0D. The texts
of a chunk are laid out as one buffer in which a single space follows each word, so
word, shingle and window contents are slices of it, and their hashes follow from
running sums instead of a loop over words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
_powers: dict[int, np.ndarray] = {}


def powers(n: int, base: np.uint64) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64, kept for later chunks."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        steps = np.full(max(n, 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[int(base)] = np.multiply.accumulate(steps)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them may pick a bucket."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class RunningHash:
    """Hashes of any slice of ``values`` from one running sum."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(n, BASE), out=sums[1:])
        self.sums, self.back = sums, powers(n + 1, INVERSE)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


@dataclass
class Words:
    """``data[starts[i]:ends[i]]`` is word i; text t has words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data - np.uint8(9)) < 5)


def lay_out(texts: list[str], lower: bool = False) -> Words:
    """Lay the texts out as words; ``lower`` folds A-Z only."""
    return lay_out_bytes([t.encode("utf-8", "surrogatepass") for t in texts], lower)


def lay_out_bytes(encoded: list[bytes], lower: bool = False) -> Words:
    bounds = np.cumsum([len(e) + 1 for e in encoded])
    data = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    space = is_space(data)
    after_word = space & np.concatenate(([False], ~space[:-1]))
    first = np.concatenate(([0], np.searchsorted(np.flatnonzero(after_word), bounds)))
    kept = data[~space | after_word]
    blank = is_space(kept)
    kept[blank] = 32
    ends = np.flatnonzero(blank)
    starts = np.concatenate(([0], ends[:-1] + 1)) if len(ends) else ends
    return Words(kept, starts.astype(np.int64), ends.astype(np.int64), first.astype(np.int64))


def word_hashes(words: Words, step: int = 1 << 20) -> np.ndarray:
    """A 64-bit hash of each word, from about ``step`` bytes at a time to keep memory small."""
    if not len(words.ends):
        return np.zeros(0, np.uint64)
    cuts = np.unique(np.append(np.searchsorted(words.ends, np.arange(0, len(words.data), step)), len(words.ends)))
    out = []
    for a, b in zip(np.append(0, cuts[:-1]), cuts):
        if b > a:
            low = words.starts[a]
            out.append(RunningHash(words.data[low:words.ends[b - 1]]).of(words.starts[a:b] - low, words.ends[a:b] - low))
    return np.concatenate(out)
