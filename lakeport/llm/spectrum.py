"""Leading eigenpairs of a symmetric matrix by slicing its spectrum.

The signs of the pivots of A - x I = L D L' tell how many eigenvalues exceed x. Counts
at well-chosen x isolate each eigenvalue; Rayleigh quotient iteration then finds it in
a few steps, and two more counts beside it prove its number.
"""

import numpy as np

#: The share of the largest entry that a single pivot needs to be taken (Bunch and Parlett).
SINGLE = (1 + 17 ** 0.5) / 8
EPSILON = np.finfo(float).eps


def count_above(matrix: np.ndarray, x: float) -> int:
    """How many eigenvalues of the symmetric ``matrix`` are larger than ``x``."""
    rest, above = matrix - x * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = np.abs(rest.diagonal())
        k = int(diagonal.argmax())
        i, j = np.unravel_index(np.abs(rest).argmax(), rest.shape)
        if rest[i, j] == 0:
            break
        if diagonal[k] >= SINGLE * abs(rest[i, j]):
            chosen, positive = [k], int(rest[k, k] > 0)
        else:  # such a pair has one eigenvalue of either sign
            chosen, positive = [int(i), int(j)], 1
        others = np.delete(np.arange(len(rest)), chosen)
        side = rest[np.ix_(others, chosen)]
        step = side @ np.linalg.solve(rest[np.ix_(chosen, chosen)], side.T)
        rest = rest[np.ix_(others, others)] - (step + step.T) / 2
        above += positive
    return above


def _iterate(matrix: np.ndarray, shift: float, found: np.ndarray,
             start: np.ndarray) -> tuple[float, np.ndarray]:
    """The eigenpair that Rayleigh quotient iteration reaches from ``shift``, across ``found``."""
    def across(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - found.T @ (found @ v)
        return v / np.linalg.norm(v)

    vector, one = across(start), np.eye(len(matrix))
    for step in range(50):
        # The first steps keep the shift, so that the nearest eigenvalue wins.
        if step > 2:
            shift = vector @ matrix @ vector
        try:
            vector = across(np.linalg.solve(matrix - shift * one, vector))
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = across(np.linalg.solve(matrix - (shift + EPSILON) * one, vector))
        value = float(vector @ matrix @ vector)
        if step > 2 and np.linalg.norm(matrix @ vector - value * vector) <= 8 * EPSILON:
            break
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit eigenvectors as rows.

    Fewer are returned where the matrix has fewer. Equal eigenvalues get vectors at
    right angles to each other.
    """
    k, size = min(k, len(matrix)), float(np.abs(matrix).sum(axis=1).max(initial=0)) or 1.0
    matrix = matrix / size  # all eigenvalues now lie between -1 and 1
    values, vectors = np.zeros(k), np.zeros((0, len(matrix)))
    counts = {-2.0: len(matrix), 2.0: 0}
    generator, close = np.random.default_rng(0), 32 * len(matrix) * EPSILON

    def count(x: float) -> int:
        if x not in counts:
            counts[x] = count_above(matrix, x)
        return counts[x]

    for number in range(1, k + 1):
        while True:
            low = max(x for x, above in counts.items() if above >= number)
            high = min(x for x, above in counts.items() if above < number)
            alone = counts[low] == number and counts[high] == number - 1
            if alone or high - low <= close:
                value, vector = _iterate(matrix, (low + high) / 2, vectors,
                                         generator.standard_normal(len(matrix)))
                if (high - low <= close or low < value < high and count(value - close) >= number
                        and count(value + close) < number):
                    break
            count((low + high) / 2)
        values[number - 1], vectors = value, np.vstack([vectors, vector])
    return values * size, vectors
