"""Document quality from a chain model that tells good lines from bad ones.

Every line is described by its own figures and those of the lines around it. The
model gives each line a probability of being good, knowing all lines of the text,
and their mean, weighted by length, tells how good the document is.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeport.llm.crf import Chain, fit
from lakeport.llm.words import SPACE, word_bounds, word_hashes

# Texts are worked on together until they have so many bytes.
CHUNK_BYTES = 4_000_000
# Longer texts are cut into chains of so many lines for learning, and only there.
CHAIN_LINES = 32


def _kind(*ranges: str) -> np.ndarray:
    table = np.zeros(256, bool)
    for ends in ranges:
        table[ord(ends[0]):ord(ends[-1]) + 1] = True
    return table


CAPITAL, SMALL, DIGIT = _kind("AZ"), _kind("az"), _kind("09")
SENTENCE = _kind(*".,;:?'")
SIGN = ~(CAPITAL | SMALL | DIGIT | SENTENCE | SPACE)
SIGN[128:] = False


@dataclass
class Quality:
    """Tells good lines from bad ones, and good documents by their share of good lines."""

    lines: Chain
    documents: Chain

    def good_share(self, texts: list[bytes]) -> np.ndarray:
        """Mean probability of being good over each text's lines, weighted by length."""
        shares = [np.empty(0)]
        for chunk in _chunks(texts):
            rows, counts, sizes = line_figures(chunk)
            good, weight = self.lines.marginals(rows, counts)[:, 1], sizes + 1.0
            firsts = np.cumsum(counts) - counts
            shares.append(np.add.reduceat(good * weight, firsts) / np.add.reduceat(weight, firsts))
        return np.concatenate(shares)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Quality of each text from 0 to 1."""
        return self.documents.marginals(*_single(self.good_share(texts)))[:, 1]


def _single(shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.stack([shares, np.ones(len(shares))], 1), np.ones(len(shares), np.int64)


def line_figures(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row of figures for each line, lines per text, and bytes per line.

    An empty text is one empty line.
    """
    counts = np.array([t.count(b"\n") + 1 for t in texts])
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.append(0, ends[:-1] + 1)
    sizes = ends - starts
    # One capital, full stop or repeated word is normal, however short the line.
    shares = [np.maximum(np.add.reduceat(table[data], starts, dtype=np.int64) - 1, 0) / (sizes + 20)
              for table in (CAPITAL, DIGIT, SENTENCE, SIGN)]

    first, last = word_bounds(data)
    hashes = word_hashes(data, first, last)
    line = np.searchsorted(starts, first, "right") - 1
    n_words = np.bincount(line, minlength=len(starts))
    follows = np.zeros(len(hashes), bool)
    follows[1:] = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    order = np.lexsort((hashes, line))
    again = np.zeros(len(hashes), bool)
    again[order[1:]] = ((hashes[order][1:] == hashes[order][:-1])
                        & (line[order][1:] == line[order][:-1]))
    repeats = [np.maximum(np.bincount(line, marked, len(starts)) - 1, 0) / (n_words + 5)
               for marked in (follows, again)]
    letters = np.bincount(line, last - first, len(starts)) / np.maximum(n_words, 1)
    # Roots, since a few such characters or repeats already say much.
    own = np.stack([*np.sqrt([*shares, *repeats]), np.minimum(letters, 40) / 10,
                    np.log1p(n_words) / 4, n_words == 0], 1).astype(float)

    # The first and the last line stand in for their missing neighbours.
    edge = np.cumsum(counts)
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[edge - counts], after[edge - 1] = own[edge - counts], own[edge - 1]
    return np.hstack([own, before, after, np.ones((len(own), 1))]), counts, sizes


def learn(texts: list[str], good: np.ndarray) -> Quality:
    """A model from whole texts with quality 1 or 0.

    All lines first take on the quality of their text. Bad texts also hold good
    lines; those that the first model takes for good are then learnt as such.
    """
    texts, good = [_bytes(t) for t in texts], np.asarray(good, np.int64)
    rows, counts, _ = line_figures(texts)
    lengths = np.array([part for n in counts.tolist()
                        for part in [CHAIN_LINES] * (n // CHAIN_LINES) + [n % CHAIN_LINES] if part])
    labels = np.repeat(good, counts)
    first = fit(rows, labels, lengths, 2)
    labels = np.maximum(labels, first.best_labels(rows, lengths))
    model = Quality(fit(rows, labels, lengths, 2), first)
    model.documents = fit(*_single(model.good_share(texts))[:1], good,
                          np.ones(len(texts), np.int64), 2, rounds=1000, ridge=1e-5)
    return model


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def learn_from_labels(docs: DataFrame, labels: DataFrame, most: int = 2000,
                      id_column: str = "doc_id", text_column: str = "text") -> Quality:
    """Learn from ``labels`` (the id column and ``quality`` 0 or 1) and the texts of ``docs``.

    At most ``most`` labelled documents are used, half of each quality where there
    are enough, chosen by a hash of their ids. Labels without a document, or with
    another quality, don't count. Without any usable label every score is 0.5.
    """
    ids, quality = F.col(id_column), F.col("quality")
    chosen = [labels.where(ids.isNotNull() & (quality == value))
              .select(ids.alias("_id"), quality.alias("_quality"))
              .orderBy(F.xxhash64("_id"), "_id").limit(most // 2) for value in (0, 1)]
    found = (docs.select(ids.alias("_id"), F.coalesce(text_column, F.lit("")).alias("_text"))
             .join(F.broadcast(chosen[0].union(chosen[1])), "_id")
             .toPandas().sort_values(["_id", "_text", "_quality"]))
    if found.empty:
        unknown = Chain(np.zeros((line_figures([b""])[0].shape[1], 2)), np.zeros((2, 2)))
        return Quality(unknown, Chain(np.zeros((2, 2)), np.zeros((2, 2))))
    return learn(found["_text"].tolist(), found["_quality"].to_numpy())


def _chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for text in texts:
        if chunk and size + len(text) > CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


def with_quality(docs: DataFrame, model: Quality, text_column: str = "text",
                 score_column: str = "quality_score") -> DataFrame:
    """Add each text's score; a column of that name is replaced. NULL counts as empty."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score([_bytes(t) for t in texts]))

    return docs.withColumn(score_column, scored(text_column))
