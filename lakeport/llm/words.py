"""Words of UTF-8 text as numpy arrays: boundaries, hashes and shingle sets.

A word is a run of bytes without ASCII white space (space and 0x09 to 0x0D).
"""

import numpy as np
from xxhash import xxh3_64_intdigest

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    codes[SPACE] = 0
    return codes


BYTE_CODES = _byte_codes()
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in an array of bytes."""
    inside = np.concatenate(([False], ~SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word with A-Z taken as a-z."""
    if not len(starts):
        return np.empty(0, np.uint64)
    powers = np.cumprod(np.full(int((ends - starts).max()) + 1, FACTOR))
    first, data = starts[0], data[starts[0]:ends[-1]]
    gaps = np.diff(np.append(starts - first, len(data)))
    place = np.arange(len(data)) - np.repeat(starts - first, gaps)
    # White space has code 0, so any place does for it.
    values = BYTE_CODES[data] * powers[np.minimum(place, len(powers) - 1)]
    return mix(np.add.reduceat(values, starts - first))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``length`` words in the lower-cased text.

    A text with fewer words gives one hash of its whole word sequence; a text
    without words, or NULL, gives an empty set.
    """
    # On bytes, lower() changes A-Z only and split() cuts at ASCII white space only.
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    if not found:
        return hashes
    length = min(length, len(found))
    count = len(found) - length + 1
    runs = hashes[:count]
    for k in range(1, length):
        runs = runs * FACTOR + hashes[k:count + k]
    return distinct(mix(runs))
