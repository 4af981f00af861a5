"""Range asymmetric numeral coding of integer blocks with one shared frequency table.

A block holds ``LANES * STEPS`` symbols. Symbol i belongs to lane i % LANES; the
lanes are coded side by side, and many blocks at a time, as numpy vectors.
"""

import numpy as np

LANES = 256
STEPS = 256
BLOCK = LANES * STEPS
SCALE = 20
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies that add up to 2^SCALE, at least 1 for each symbol that occurs."""
    present = counts > 0
    spare = (1 << SCALE) - int(present.sum())
    if spare < 0:
        raise ValueError(f"more than {1 << SCALE} different symbols")
    total = max(1, int(counts.sum()))
    scaled = present + (counts.astype(np.float64) * (spare / total)).astype(np.int64)
    scaled[int(np.argmax(counts))] += (1 << SCALE) - int(scaled.sum())
    return scaled.astype(np.uint64)


def encode(blocks: np.ndarray, frequencies: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Final lane states and 32-bit words of each row of ``blocks`` (n, BLOCK)."""
    bases = np.cumsum(frequencies) - frequencies
    symbols = blocks.reshape(-1, STEPS, LANES)
    states = np.full((len(symbols), LANES), LOW)
    full = np.empty(symbols.shape, bool)
    words = np.empty(symbols.shape, np.uint32)
    limit = np.uint64(63 - SCALE)
    for step in reversed(range(STEPS)):
        now = symbols[:, step]
        frequency = frequencies[now]
        full[:, step] = out = states >= (frequency << limit)
        words[:, step] = states.astype(np.uint32)
        states = np.where(out, states >> WORD, states)
        whole = states // frequency
        states = (whole << np.uint64(SCALE)) + (states - whole * frequency) + bases[now]
    return [(s, w[f]) for s, w, f in zip(states, words, full, strict=True)]


def decode(coded: list[tuple[np.ndarray, np.ndarray]], frequencies: np.ndarray) -> np.ndarray:
    """The rows that ``encode`` was given."""
    bases = np.cumsum(frequencies) - frequencies
    owner = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies.astype(np.int64))
    states = np.stack([s for s, _ in coded])
    sizes = np.array([len(w) for _, w in coded])
    words = np.concatenate([*(w for _, w in coded), np.zeros(1, np.uint32)])
    place = np.cumsum(sizes) - sizes
    symbols = np.empty((len(coded), STEPS, LANES), np.uint32)
    for step in range(STEPS):
        slot = states & np.uint64((1 << SCALE) - 1)
        symbols[:, step] = now = owner[slot]
        states = frequencies[now] * (states >> np.uint64(SCALE)) + slot - bases[now]
        low = states < LOW
        order = np.cumsum(low, axis=1)
        index = np.where(low, place[:, None] + order - 1, len(words) - 1)
        states = np.where(low, (states << WORD) | words[index], states)
        place = place + order[:, -1]
    return symbols.reshape(len(coded), BLOCK)
