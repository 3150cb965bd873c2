"""Keys of 23-bit words under the perfect binary Golay code.

Every 23-bit word lies within three bits of exactly one of the 4,096
codewords.  Words that differ in at most one bit therefore share a key when
one of them gives its own codeword and the other the codewords of itself and
of all words one bit away - on average five keys instead of 23 variants.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

BITS = 23
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the code.
GENERATOR = 0b101011100011


def _remainder(words: np.ndarray) -> np.ndarray:
    """The remainder of each word, read as a polynomial, by the generator."""
    rest = words.astype(np.uint32)
    for bit in range(BITS - 1, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ np.uint32(GENERATOR << (bit - 11)), rest)
    return rest


@lru_cache(maxsize=1)
def _errors() -> np.ndarray:
    """The error pattern of at most three bits for each of the 2,048 remainders."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(BITS), n)],
                        dtype=np.uint32)
    table = np.zeros(1 << 11, dtype=np.uint32)
    table[_remainder(patterns)] = patterns
    return table


def nearest(words: np.ndarray) -> np.ndarray:
    """The index (12 bits) of the codeword nearest to each word."""
    words = words.astype(np.uint32)
    return (words ^ _errors()[_remainder(words)]) >> 11


def nearby(words: np.ndarray, width: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the distinct codeword indices of itself and of all words
    that differ in one of the lowest ``width`` bits: positions, indices."""
    flips = np.array([0] + [1 << b for b in range(width)], dtype=np.uint32)
    found = np.sort(nearest(words.astype(np.uint32)[:, None] ^ flips), axis=1)
    new = np.ones(found.shape, dtype=bool)
    new[:, 1:] = found[:, 1:] != found[:, :-1]
    return np.nonzero(new)[0], found[new]
