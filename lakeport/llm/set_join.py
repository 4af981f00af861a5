"""Exact Jaccard self-join of word shingles by partitioning the universe of shingles.

The universe is cut into segments by hash. Two sets that differ in at most U
shingles and are cut into more than U segments agree on at least one whole
segment, so a hash join on segment contents finds every similar pair. Candidates
are then verified on their full sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeport.llm.components import connected_components
from lakeport.llm.stages import staged
from lakeport.llm.words import distinct, mix, shingle_set

# Chance that a shingle of one text also occurs in an unrelated one. It only
# steers the cost estimate, never which pairs are found.
COMMON_SHARE = 0.02
# Up to this many sets that agree on a segment are paired with each other;
# larger groups are first tied to one member.
SMALL_GROUP = 8
# Comparisons of each set with others in its large groups, in every round.
TIES = 4
# Sums that estimate how frequent shingles are (a power of two).
COUNTERS = 2 ** 18
# Buckets of the counts that tell most dissimilar sets apart without their shingles.
SKETCH = 128
# Shingles, about, of the sets that one task compares with each other.
BLOCK = 2 ** 22


@dataclass(frozen=True)
class Threshold:
    """Jaccard similarity of at least ``part / whole``, which can't be below one half:
    similar sets then lie in neighbouring size bands."""

    part: int
    whole: int

    def __post_init__(self):
        if not self.whole <= 2 * self.part <= 2 * self.whole:
            raise ValueError(f"the threshold must lie between 0.5 and 1, not {self.part}/{self.whole}")

    def smallest_partner(self, size: int) -> int:
        return -(-size * self.part // self.whole)

    def difference(self, size: int, partner: int) -> int:
        """Most shingles in only one of two similar sets of these sizes."""
        return (size + partner) * (self.whole - self.part) // (self.whole + self.part)

    def possible(self, a: dict, b: dict) -> np.ndarray:
        """Which of the sets ``a`` and ``b``, compared in turn, may be similar.

        ``size`` is a set's size, ``rest`` the number of its shingles from the shared
        one on, in the common order, and ``sketch`` its counts of shingles per bucket.
        The sets can't share more than the smaller rest, if they share none before, nor
        differ by less than their counts. So no similar pair is ruled out at its first
        shared shingle.
        """
        sizes = a["size"].astype(np.int64) + b["size"]
        near = np.flatnonzero(
            np.minimum(a["rest"], b["rest"]).astype(np.int64) * (self.whole + self.part) >= sizes * self.part)
        apart = np.abs(a["sketch"][near].astype(np.int16) - b["sketch"][near]).sum(axis=1)
        return near[apart <= self.difference(sizes[near], 0)]

    def similar(self, a: np.ndarray, b: np.ndarray) -> bool:
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return self.whole * shared >= self.part * (len(a) + len(b) - shared)

    def largest_difference(self, size: int, band: int) -> int:
        """The same for a set and any partner, the smaller of both lying in ``band``."""
        partner = min(size, 2 ** (band + 1) - 1) * self.whole // self.part
        if size.bit_length() - 1 != band:
            partner = 2 ** (band + 1) - 1
        return self.difference(size, partner)


def allocate(threshold: Threshold, band: int, n_sets: int) -> tuple[int, bool]:
    """Number of segments for sets of 2^band to 2^(band+1)-1 shingles, and whether
    they are matched up to one deletion.

    Exact segments cost one index entry each, but small ones agree by chance, the
    more often the more sets there are. A segment matched up to one deletion uses
    up two differences, so half as many, twice as large, are enough, at one entry
    per shingle. The cheaper way by estimated entries and false candidates wins.
    """
    sizes = (2 ** band, 2 ** (band + 1) - 1)
    size, top = sizes
    needed = threshold.largest_difference(top, band) + 1
    halves = (needed + 1) // 2
    best = (halves + top + n_sets * halves * math.exp(-2 * size / halves), halves, True)
    if needed == 1:
        return 1, False
    for stretch in (1.0, 1.15, 1.3, 1.6, 2.0):
        segments = math.ceil(needed * stretch)
        chance = max(_chance(n, segments, threshold.largest_difference(n, band) + 1)
                     for n in sizes)
        best = min(best, (needed + n_sets * chance, segments, False))
    return best[1:]


def _chance(size: int, segments: int, published: int) -> float:
    """Expected agreements of two unrelated sets on the largest ``published`` segments."""
    mean, chance = size / segments, 0.0
    for k in reversed(range(int(mean) + 40)):
        share = math.exp(-mean + k * math.log(mean) - math.lgamma(k + 1))
        taken = min(published, segments * share)
        chance, published = chance + taken * share * COMMON_SHARE ** k, published - taken
    return chance


def segment_keys(shingles: np.ndarray, threshold: Threshold,
                 plan: list[tuple[int, bool]]) -> np.ndarray:
    """Index entries of a set: any two similar sets have one in common.

    A pair is cut by the plan for the size band of its smaller set, so a set
    takes part in its own band and in that of its smallest partner. Of m exact
    segments a similar pair shares at least m - U, so each set may leave out its
    m - U - 1 smallest segments by one order that holds for all sets.
    """
    size = len(shingles)
    if not size:
        return np.empty(0, np.uint64)
    keys, scattered = [], mix(shingles)
    for band in {size.bit_length() - 1, threshold.smallest_partner(size).bit_length() - 1}:
        segments, one_deletion = plan[band]
        place = ((shingles >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
        counts = np.bincount(place, minlength=segments)
        sums = np.zeros(segments, np.uint64)
        full = np.flatnonzero(counts)
        sums[full] = np.add.reduceat(scattered, (np.cumsum(counts) - counts)[full])
        salt = mix(np.arange(segments, dtype=np.uint64) + np.uint64((band + 1) << 40))
        content = mix(sums + salt)
        if one_deletion:
            keys += [content, mix(sums[place] - scattered + salt[place])]
        else:
            most = threshold.largest_difference(size, band) + 1
            keys.append(content[np.lexsort((content, counts))[-most:]])
    return distinct(np.concatenate(keys))


def _signatures(docs: DataFrame, length: int, threshold: Threshold, plan: list) -> DataFrame:
    """Size, identity (a hash of the whole set) and index entries of each text."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, length) for text in batch["text"]]
            yield pd.DataFrame({
                "id": batch["id"], "size": [len(s) for s in sets],
                "node": [_identity(s) for s in sets],
                "keys": [segment_keys(s, threshold, plan).view(np.int64) for s in sets]})

    return docs.mapInPandas(sign, "id long, size int, node long, keys array<long>")


def _identity(shingles: np.ndarray) -> int:
    return int(mix(np.add.reduce(mix(shingles), keepdims=True) + np.uint64(len(shingles)))
               .view(np.int64)[0])


def _groups(entries: DataFrame, small: int, threshold: Threshold | None = None) -> DataFrame:
    """Pairs of sets that share an index entry, from rows (key, node, part).

    Groups of up to ``small`` sets give all their pairs of different parts. With a
    ``threshold`` and its columns they give pairs of parts instead, just enough to
    connect all parts with sets that may be similar. In a
    larger one every set is paired with one of them, another in every group, and
    ``key`` names the group. The rows are sorted by key and read as a stream, so no
    group is held whole.
    """
    def pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, large = None, None
        for batch in batches:
            rows = {c: batch[c].to_numpy() for c in batch if c != "sketch"}
            if threshold:
                rows["sketch"] = np.frombuffer(b"".join(batch["sketch"]), np.uint8).reshape(-1, SKETCH)
            if large is not None:
                more = int(np.searchsorted(rows["key"] != large[0], True))
                if more:
                    yield _tied(large, {c: v[:more] for c, v in rows.items()})
                    rows = {c: v[more:] for c, v in rows.items()}
                if not len(rows["key"]):
                    continue
                large = None
            if kept is not None:
                rows = {c: np.concatenate((kept[c], v)) for c, v in rows.items()}
            key = rows["key"]
            starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
            last = starts[-1]
            if len(key) - last > small:
                large = tuple(rows[c][last] for c in ("key", "node"))
                kept = None
                yield from _pairs(rows, starts, small, threshold)
            else:
                kept = {c: v[last:] for c, v in rows.items()}
                yield from _pairs({c: v[:last] for c, v in rows.items()}, starts[:-1], small, threshold)
        if kept is not None:
            yield from _pairs(kept, np.zeros(1, np.int64), small, threshold)

    return (entries.repartition("key")
            .sortWithinPartitions("key", F.xxhash64("node", "key"), "node")
            .mapInPandas(pair, "a long, b long, key long"))


def _tied(first: tuple, rows: dict) -> pd.DataFrame:
    return pd.DataFrame({"a": np.full(len(rows["node"]), first[1]), "b": rows["node"],
                         "key": pd.array(rows["key"], "Int64")})


def _pairs(rows: dict, starts: np.ndarray, small: int,
           threshold: Threshold | None) -> Iterator[pd.DataFrame]:
    if not len(starts):
        return
    node, part, total = rows["node"], rows["part"], len(rows["key"])
    lengths = np.diff(np.append(starts, total))
    run = np.repeat(np.arange(len(starts)), lengths)
    is_small = (lengths <= small)[run]
    label = np.unique(part, return_inverse=True)[1]
    for step in range(1, min(small, int(lengths.max()))):
        left = np.flatnonzero(is_small[:-step] & (run[:-step] == run[step:])
                              & (label[:-step] != label[step:]))
        if threshold and len(left):
            sides = ({c: rows[c][left + k] for c in ("size", "rest", "sketch")} for k in (0, step))
            left = left[threshold.possible(*sides)]
            left = left[[_tie(label, k, k + step) for k in left]] if len(left) else left
            if len(left):
                yield pd.DataFrame({"a": part[left], "b": part[left + step], "key": None})
        elif len(left):
            yield pd.DataFrame({"a": node[left], "b": node[left + step], "key": None})
    for k in np.flatnonzero(lengths > small):
        own = slice(starts[k], starts[k] + lengths[k])
        yield _tied((rows["key"][starts[k]], node[starts[k]]), {c: v[own] for c, v in rows.items()})


def _tie(label: np.ndarray, a: int, b: int) -> bool:
    """Give all rows labelled like ``a`` or ``b`` one label; whether they had two."""
    if label[a] == label[b]:
        return False
    label[label == label[b]] = label[a]
    return True


def _linked(parts: DataFrame, open_sets: DataFrame, sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Links between similar sets that connect the parts as all such links would.

    ``parts`` are pairs (a, b) of parts that may hold similar sets. All sets of the parts
    that these connect are compared with each other, in blocks of bounded size, so that
    neither the pairs that turn out dissimilar nor the links within a part become rows.
    """
    clusters = staged(connected_components(parts), "clusters")
    members = (open_sets.join(clusters.select(F.col("node").alias("part"), F.col("component").alias("cluster")), "part")
               .join(sets, "node"))
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum(F.size("shingles")) / BLOCK).alias("blocks"))
    dealt = (members.join(blocks, "cluster").withColumn("block", F.pmod("node", "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "node", "part", "shingles"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.asarray(s, np.int64).view(np.uint64) for s in group["shingles"]]
        sizes = np.array([len(s) for s in sets])
        columns = {"size": sizes, "rest": sizes, "sketch": np.frombuffer(
            b"".join(map(sketch, sets)), np.uint8).reshape(-1, SKETCH)}
        label, block = np.unique(group["part"], return_inverse=True)[1], group["block"].to_numpy()
        one_block, links = group["low"].iloc[0] == group["high"].iloc[0], []
        for a in range(len(sets)):
            others = a + 1 + np.flatnonzero((label[a + 1:] != label[a]) & (one_block | (block[a + 1:] != block[a])))
            sides = ({c: v[k] for c, v in columns.items()} for k in (np.full_like(others, a), others))
            for b in others[threshold.possible(*sides)]:
                if label[a] != label[b] and threshold.similar(sets[a], sets[b]):
                    _tie(label, a, b)
                    links.append((a, b))
        ends = np.array(links, np.int64).reshape(-1, 2)
        node = group["node"].to_numpy()
        return pd.DataFrame({"a": node[ends[:, 0]], "b": node[ends[:, 1]]})

    return dealt.groupBy("cluster", "low", "high").applyInPandas(compare, "a long, b long")


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Threshold) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    sides = [sets.select(F.col("node").alias(c), F.col("shingles").alias(f"{c}_set"),
                         F.size("shingles").alias(f"{c}_size")) for c in "ab"]
    sizes = [s.select(c, f"{c}_size") for s, c in zip(sides, "ab", strict=True)]
    part, whole = threshold.part, threshold.whole
    near = (pairs.where("a <> b").join(sizes[0], "a").join(sizes[1], "b")
            .where(f"least(a_size, b_size) * {whole} >= greatest(a_size, b_size) * {part}")
            .select("a", "b"))
    return (near.join(sides[0], "a").join(sides[1], "b")
            .withColumn("shared", F.size(F.array_intersect("a_set", "b_set")).cast("long"))
            .where(f"{whole} * shared >= {part} * (a_size + b_size - shared)")
            .select("a", "b"))


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      shingle_words: int = 5, part: int = 80, whole: int = 100) -> DataFrame:
    """Group texts whose sets of word shingles have Jaccard similarity >= part/whole.

    Returns one row per input row: the id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id reachable over links between similar texts.
    Texts without words, and NULL texts, have an empty set and link with nothing.
    Rows with a NULL id keep a NULL component unless their text has a twin with
    an id. Other columns are ignored.

    No link that joins two groups is missed. Equal sets count as one node, told
    apart by a 64-bit hash. Where many sets share a segment, all are compared with
    one of them; sets that this does not join are grouped again by their rare shingles,
    until no large group spans two components.
    """
    threshold = Threshold(part, whole)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    n_docs = docs.count()
    plan = [allocate(threshold, band, n_docs) for band in range(40)]
    signed = staged(_signatures(docs, shingle_words, threshold, plan), "signatures")
    nodes = signed.where("size > 0").groupBy("node").agg(
        F.min("id").alias("id"), F.first("keys").alias("keys"))
    entries = nodes.select(F.explode("keys").alias("key"), "node", F.col("node").alias("part"))
    found = staged(_groups(entries, SMALL_GROUP), "candidates")

    wanted = found.select(F.col("a").alias("node")).union(found.select("b")).distinct()
    origin = signed.join(wanted, "node", "left_semi").groupBy("node").agg(F.min("id").alias("id"))

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, shingle_words) for text in batch["text"]]
            yield pd.DataFrame({"node": [_identity(s) for s in sets],
                                "shingles": [s.view(np.int64) for s in sets]})

    sets = staged(docs.join(origin.select("id"), "id", "left_semi")
                  .mapInPandas(full_sets, "node long, shingles array<long>")
                  .join(wanted, "node", "left_semi").dropDuplicates(["node"]), "sets")

    links, small, seed = None, SMALL_GROUP, 0
    while True:
        # In large groups a few comparisons for each set are enough to tie most of them.
        pairs = (found.where("key is not null and a <> b")
                 .groupBy("b", F.pmod("key", F.lit(TIES))).agg(F.min("a").alias("a")).select("a", "b"))
        near = found.where("key is null").select("a", "b")
        if links is None:
            pairs = pairs.union(near)
        new = _verified(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                        sets, threshold)
        links = staged(new if links is None else links.union(new).union(
            _linked(near, open_sets, sets, threshold)), "links")
        components = staged(connected_components(links), "components")
        members = (found.where("key is not null").select("key", F.col("b").alias("node")).distinct()
                   .join(components, "node", "left")
                   .withColumn("part", F.coalesce("component", "node")))
        split = members.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high"))
        open_sets = staged(
            members.join(split.where("low <> high").select("key"), "key", "left_semi")
            .select("node", "part").distinct(), "open")
        if open_sets.isEmpty():
            break
        small, seed = small * 16, seed + 1
        found = staged(_groups(_regrouped(open_sets, sets, threshold, seed), small, threshold),
                       "candidates")

    named = (signed.select("id", "size", "node").join(components, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    lowest = named.where("size > 0").groupBy("component").agg(F.min("id").alias("lowest"))
    return named.join(lowest, "component", "left").select(
        F.col("id").alias(id_column), F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("lowest")).otherwise(F.col("id")).alias("component_id"))


def without_near_duplicates(docs: DataFrame, **similarity) -> DataFrame:
    """One row of every group of similar texts, and all rows without words.

    Repeated rows and ids, and NULL ids, play no part: rows are numbered anew.
    ``similarity`` takes what ``similar_documents`` does. All columns pass through.
    """
    row = "_row"
    while row in docs.columns:
        row += "_"
    numbered = staged(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = similar_documents(numbered, row, **similarity)
    kept = groups.where(F.col(row) == F.col("component_id")).select(row)
    return numbered.join(kept, row, "left_semi").select(*docs.columns)


def rare_shingles(shingles: np.ndarray, threshold: Threshold, counters: np.ndarray) -> np.ndarray:
    """The rarest shingles of a set: any two similar sets have one of them in common.

    A similar pair shares at least ``smallest_partner(size)`` shingles of each set.
    Each may therefore leave out all but one of that many, by one order that holds
    for all sets. Here the most frequent ones go, as ``counters`` estimates them.
    """
    kept = len(shingles) - threshold.smallest_partner(len(shingles)) + 1
    often = counters[(shingles % np.uint64(len(counters))).astype(np.int64)]
    return shingles[np.lexsort((shingles, often))[:kept]]


def sketch(shingles: np.ndarray) -> bytes:
    """Counts of the shingles in SKETCH buckets, 255 standing for more as well."""
    counts = np.bincount((shingles % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _regrouped(open_sets: DataFrame, sets: DataFrame, threshold: Threshold, seed: int) -> DataFrame:
    """Index entries of the sets (node, part) by their rare shingles.

    Unlike segments, these tell apart sets that have only a widespread passage in
    common. Frequencies come from a table of COUNTERS sums, whatever the input's size.
    """
    full = staged(sets.join(open_sets, "node").select("node", "part", "shingles"), "open_sets")
    sums = (full.select(F.explode("shingles").alias("shingle"))
            .select(F.expr(f"shingle & {COUNTERS - 1}").alias("place")).groupBy("place").count().toArrow())
    counters = np.zeros(COUNTERS, np.int64)
    counters[sums["place"].to_numpy()] = sums["count"].to_numpy()

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [np.asarray(s, np.int64).view(np.uint64) for s in batch["shingles"]]
            keys = [mix(rare_shingles(s, threshold, counters) + np.uint64(seed)).view(np.int64)
                    for s in sets]
            yield pd.DataFrame({"node": batch["node"], "part": batch["part"], "keys": keys,
                                "size": [len(s) for s in sets], "sketch": [sketch(s) for s in sets]})

    return (full.mapInPandas(sign, "node long, part long, keys array<long>, size int, sketch binary")
            .select(F.posexplode("keys").alias("place", "key"), "node", "part", "size", "sketch")
            .withColumn("rest", F.col("size") - F.col("place")).drop("place"))
