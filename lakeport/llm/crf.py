"""A linear-chain conditional random field on ragged batches of feature rows.

Sequences lie one after the other in a matrix of features, and ``lengths`` tells
where each ends. All sequences of a batch advance together, one step at a time.
"""

from dataclasses import dataclass

import numpy as np


def _places(lengths: np.ndarray) -> list[np.ndarray]:
    """For every step, the rows that stand there in the sequences that reach so far."""
    order = np.argsort(-lengths, kind="stable")
    starts, falling = (np.cumsum(lengths) - lengths)[order], -lengths[order]
    reach = np.searchsorted(falling, -np.arange(lengths.max() if len(lengths) else 0))
    return [starts[:n] + step for step, n in enumerate(reach.tolist())]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class Chain:
    """Scores of labels by feature (``weights``) and by the label before (``steps``)."""

    weights: np.ndarray
    steps: np.ndarray

    def _sums(self, rows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each row's own label scores, and those of all ways up to it and on from it."""
        own = rows @ self.weights
        before, after = own.copy(), np.zeros_like(own)
        places = _places(lengths)
        for now in places[1:]:
            before[now] += _log_sum(before[now - 1][:, :, None] + self.steps, 1)
        for now in places[:0:-1]:
            after[now - 1] = _log_sum((own[now] + after[now])[:, None, :] + self.steps, 2)
        return own, before, after

    def marginals(self, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of every label in every row, by the forward-backward sums."""
        _, before, after = self._sums(rows, lengths)
        both = before + after
        return np.exp(both - _log_sum(both, 1)[:, None])

    def best_labels(self, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The likeliest sequences of labels, by Viterbi's algorithm."""
        best = rows @ self.weights
        back = np.zeros(best.shape, np.int64)
        places = _places(lengths)
        for now in places[1:]:
            ways = best[now - 1][:, :, None] + self.steps
            back[now] = ways.argmax(1)
            best[now] += ways.max(1)
        labels = best.argmax(1)
        for now in places[:0:-1]:
            labels[now - 1] = back[now, labels[now]]
        return labels


def fit(rows: np.ndarray, labels: np.ndarray, lengths: np.ndarray, n_labels: int,
        rounds: int = 100, rate: float = 0.2, ridge: float = 1e-3) -> Chain:
    """Learn a chain from labelled sequences by gradient steps on their likelihood."""
    model = Chain(np.zeros((rows.shape[1], n_labels)), np.zeros((n_labels, n_labels)))
    later = np.ones(len(rows), bool)
    later[np.cumsum(lengths) - lengths] = False
    later = np.flatnonzero(later)
    seen = np.eye(n_labels)[labels]
    seen_steps = seen[later - 1].T @ seen[later]
    values = [model.weights, model.steps]
    mean, spread = ([np.zeros_like(v) for v in values] for _ in range(2))
    for step in range(1, rounds + 1):
        own, before, after = model._sums(rows, lengths)
        whole = _log_sum(before + after, 1)
        expected = np.exp(before + after - whole[:, None])
        pairs = np.exp(before[later - 1][:, :, None] + model.steps
                       + (own + after)[later][:, None, :] - whole[later][:, None, None]).sum(0)
        slopes = ((rows.T @ (seen - expected)) / len(rows), (seen_steps - pairs) / len(rows))
        for value, slope, m, s in zip(values, slopes, mean, spread, strict=True):
            slope = slope - ridge * value
            m += 0.1 * (slope - m)
            s += 0.001 * (slope ** 2 - s)
            value += rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return model
