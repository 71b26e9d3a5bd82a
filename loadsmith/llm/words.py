"""Fast word hashing shared by the text operators.

Texts are cut into words and every word becomes a 64-bit code, so that n-grams,
sets and windows are NumPy operations on integer arrays instead of strings.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)
STEP = np.uint64(0x9E3779B97F4A7C15)

#: Texts that a task turns into Python objects at once.
TEXTS_AT_ONCE = 250
_kept: dict = {}


def kept(key: tuple, make: Callable):
    """``make()``, kept for later tasks of this Python worker until one needs something else."""
    if key not in _kept:
        forget_kept()
        _kept[key] = make()
    return _kept[key]


def forget_kept() -> None:
    """Free what tasks of another operator left: a worker serves one job after another, and tables of words are large."""
    if _kept:
        _kept.clear()
        gc.collect()  # functions and the tables that they fill refer to each other


def few_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``TEXTS_AT_ONCE``, so that what a task makes of them stays small."""
    forget_kept()
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


class WordCodes(dict):
    """Word to fixed-size bytes, computed once per distinct word.

    It holds at most ``limit`` words: a full table starts again from empty, so
    memory stays bounded however many distinct words a partition has.
    """

    def __init__(self, code: Callable[..., bytes], limit: int = 400_000):
        super().__init__()
        self.code, self.limit = code, limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.code(word)
        return value

    def join(self, words: Iterable) -> bytes:
        return b"".join(map(self.__getitem__, words))


#: A random number for each byte; 0 for ASCII white space, and the same for both cases of A-Z.
BYTE_CODES = np.random.default_rng(2024).integers(1, 2**63, 256, np.uint64)
BYTE_CODES[ord("A") : ord("Z") + 1] = BYTE_CODES[ord("a") : ord("z") + 1]
BYTE_CODES[[0x20, *range(0x09, 0x0E)]] = 0
BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 20


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    return tuple(
        np.multiply.accumulate(np.r_[np.uint64(1), np.full(count - 1, base, np.uint64)]) for base in (BASE, pow(BASE, -1, 2**64))
    )


def word_hashes(text: str | None) -> np.ndarray:
    """A hash for each word between ASCII white space, with A-Z in lower case.

    All words are hashed at once: a word's sum of byte codes times rising powers,
    divided by the power at its start, does not depend on where the word stands.
    """
    codes = BYTE_CODES[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
    found = []
    while len(codes):
        end = len(codes)
        if end > CHUNK_BYTES:
            spaces = np.flatnonzero(codes[:CHUNK_BYTES] == 0)
            after = spaces if len(spaces) else CHUNK_BYTES + np.flatnonzero(codes[CHUNK_BYTES:] == 0)[:1]
            end = int(after[-1]) + 1 if len(after) else end
        part, codes = codes[:end], codes[end:]
        inside = part != 0
        starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
        if len(starts):
            up, down = _powers(max(CHUNK_BYTES, 1 << (end - 1).bit_length()))
            found.append(mix(np.add.reduceat(part * up[:end], starts) * down[starts]))
    return np.concatenate(found) if found else codes


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` words; empty if there are fewer."""
    if len(words) < n:
        return words[:0]
    last = len(words) - n + 1
    total = words[:last].copy()
    for k in range(1, n):
        total = mix(total + STEP) + words[k : last + k]
    return mix(total)
