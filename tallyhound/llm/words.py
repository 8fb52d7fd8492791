"""Words, their hashes and windows over them, for use inside tasks."""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

PUNCTUATION = string.punctuation.encode()
_PUNCTUATION_TO_SPACE = bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION))
# 2^64 divided by the golden ratio: an odd multiplier that spreads low bits over the whole word.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def split_words(body: bytes) -> list[bytes]:
    """The lower-case words of a UTF-8 text. ASCII white space and punctuation separate them."""
    return (
        body.decode(errors="replace")
        .lower()
        .encode()
        .translate(_PUNCTUATION_TO_SPACE)
        .split()
    )


def iter_shingles(words: Sequence[bytes], length: int) -> Iterable[bytes]:
    """Every run of ``length`` words, joined by spaces. Fewer words make one shingle, and no words none."""
    length = min(length, len(words))
    return (
        words
        if length == 1
        else map(b" ".join, zip(*(words[shift:] for shift in range(length))))
    )


def hashes_of(items: Iterable[bytes]) -> np.ndarray:
    """A 64-bit hash of each item."""
    return np.fromiter(map(xxh3_64_intdigest, items), np.uint64)


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A polynomial hash of every run of ``length`` hashes; none if there are fewer."""
    count = max(len(hashes) - length + 1, 0)
    rolled = hashes[:count] * GOLDEN_RATIO_64
    for shift in range(1, length):
        rolled += hashes[shift : shift + count]
        rolled *= GOLDEN_RATIO_64
    return rolled


def sliding_minima(values: np.ndarray, length: int) -> np.ndarray:
    """The least of every run of ``length`` values, in logarithmically many passes."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all the ranges ``[start, start + length)``, one range after another."""
    lengths = lengths.astype(np.int64)
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
