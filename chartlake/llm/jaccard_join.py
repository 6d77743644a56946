"""Documents linked by the overlap of their word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  The join finds every document's group of (directly or indirectly)
linked documents:

1. Each text becomes a set of shingle hashes and a *point*: the shingles are
   hashed into groups, and the point holds the count of each group.  The sum
   of the smaller coordinates of two points is an upper bound of the overlap
   of their sets.
2. Texts with equal sets are one node from here on.
3. Nodes are dealt into shards by min-hash keys.  The number of keys is chosen so
   that two linked documents miss each other with a probability below
   ``MISSED``.  In each shard an R-tree over the points yields the pairs whose
   bound reaches the threshold.  They form candidate groups.
4. Inside each candidate group, the surviving pairs are verified on the exact
   sets, unless their documents are already connected.

No step lists all pairs of a group: tasks report one link per document.  Shards
and candidate groups above a fixed size are cut into blocks.  Documents are linked within their block first, and
then only what is still apart is compared across blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.components import connected_components
from chartlake.llm.staging import broadcast_if_small, staged, whole_groups

#: Probability that no shard holds both documents of a pair exactly at the threshold.
MISSED = 1e-9
#: Min-hashes combined in one shard key.
KEY_HASHES = 3
#: Coordinates of a point while candidates are searched, and while they are verified.
GROUPS, FINE_GROUPS = 64, 256
#: Points in a leaf of the R-tree, and children of an inner node.
FAN_OUT = 32
#: Points of a shard, and shingles of a candidate group, that one block may hold.
BLOCK_POINTS, BLOCK_SHINGLES = 4096, 4_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles of ``text``.

    A-Z count as a-z, and words are separated by ASCII white space.  A text with fewer words
    than a shingle has one shingle, all its words; no words give an empty set.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    size = min(words, len(hashes))
    mixed = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i : len(mixed) + i]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return mixed[np.concatenate(([True], mixed[1:] != mixed[:-1]))]


def linked_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs (doc_id, text)``.

    Documents link when ``100 * intersection >= percent * union`` of their sets
    of shingles of ``words`` words.  ``component_id`` is the smallest ``doc_id``
    reachable over links, the document's own included.  NULL and empty texts have no shingles
    and no links.  Rows with the same ``doc_id`` count as one node.  Other columns are ignored.
    """
    keys = math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** KEY_HASHES)))
    points = staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _points(batches, words, keys),
        "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>, point binary"), "points")

    nodes = (points.where("n_shingles > 0 AND doc_id IS NOT NULL")
             .groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc_id")))
    nodes = staged(nodes, "nodes")
    node_points = points.join(nodes, ["doc_id", "set_a", "set_b"], "left_semi")
    def with_points(tasks: DataFrame) -> DataFrame:
        return tasks.join(node_points.select("doc_id", "n_shingles", "point"), "doc_id")

    shards = node_points.select(F.explode("keys").alias("shard"), "doc_id", F.lit(1).alias("weight"))
    candidates = connected_components(_linked(shards, BLOCK_POINTS, with_points, lambda batches: _candidate_links(batches, percent)))
    members = staged(candidates.join(node_points.select(F.col("doc_id").alias("id"), "n_shingles"), "id").select(
        F.col("component").alias("shard"), F.col("id").alias("doc_id"), F.col("n_shingles").alias("weight")), "candidates")

    def with_sets(tasks: DataFrame) -> DataFrame:
        texts = docs.select(F.col("doc_id").cast("long"), "text").join(
            broadcast_if_small(tasks.select("doc_id").distinct()), "doc_id", "left_semi")
        return texts.mapInArrow(lambda batches: _sets(batches, words), "doc_id long, shingles binary").join(broadcast_if_small(tasks), "doc_id")

    groups = connected_components(_linked(members, BLOCK_SHINGLES, with_sets, lambda batches: _verified_links(batches, percent)))

    by_set = nodes.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "set_a", "set_b", F.coalesce("component", "doc_id").alias("component_id"))
    return points.join(by_set, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _linked(members: DataFrame, limit: int, attach: Callable[[DataFrame], DataFrame], link: Callable) -> DataFrame:
    """Links ``(a, b)`` that connect whatever pairs ``link`` finds within the shards of ``members (shard, doc_id, weight)``.

    ``attach`` adds to the rows of tasks what ``link`` compares.  A shard that weighs more than ``limit`` is cut into blocks, and at first
    documents are compared only within their block.  In a shard of near copies that connects nearly all.  Then
    the shard's largest connected part needs no comparisons within itself any more, only with the rest, and the rest with
    itself.  So the rows of tasks grow in proportion to the shard as long as few of its documents stay apart.
    """
    totals = staged(members.groupBy("shard").agg(F.count("*").alias("rows"), F.sum("weight").alias("total")).where("rows > 1")
                    .select("shard", F.ceil(F.col("total") / limit).cast("int").alias("blocks")), "shards")
    dealt = staged(members.join(broadcast_if_small(totals), "shard"), "dealt")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    tasks = staged(dealt.select("doc_id", F.xxhash64("shard", own).alias("task"), F.lit(-1).alias("block")), "tasks")
    links = staged(_by_task(attach(tasks)).mapInArrow(link, "a long, b long"), "links")
    crowded = dealt.where("blocks > 1")
    if crowded.isEmpty():
        return links
    apart = staged(_apart(crowded.drop("blocks"), connected_components(links), limit), "tasks")
    return links.union(_by_task(attach(apart)).mapInArrow(link, "a long, b long"))


def _apart(members: DataFrame, parts: DataFrame, limit: int) -> DataFrame:
    """Tasks that compare each shard's largest connected part with the rest, and the rest with itself, in blocks up to ``limit``.

    ``parts`` is ``(id, component)``.  Documents are compared if their ``block`` differs, or all if it is -1.
    """
    rows = members.join(parts.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    sizes = rows.groupBy("shard", "component").agg(F.sum("weight").alias("weight"))
    largest = sizes.groupBy("shard").agg(F.max(F.struct("weight", "component")).alias("main"), F.sum("weight").alias("total")).select(
        "shard", F.col("main.component").alias("main"), F.ceil(F.col("main.weight") / limit).cast("int").alias("main_blocks"),
        F.ceil((F.col("total") - F.col("main.weight")) / limit).cast("int").alias("rest_blocks")).where("rest_blocks > 0")
    rows = rows.join(broadcast_if_small(staged(largest, "largest")), "shard").withColumn("in_main", F.col("component") == F.col("main"))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("doc_id"), F.when(F.col("in_main"), F.col("main_blocks")).otherwise(F.col("rest_blocks"))))

    def each(blocks: str, task: Callable[[Column], Column], block: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(blocks) - 1), lambda i: F.struct(task(i).alias("task"), block(i).cast("int").alias("block")))

    def among_rest(i: Column) -> Column:
        return F.xxhash64("shard", F.lit("rest"), F.least("own", i.cast("long")), F.greatest("own", i.cast("long")))

    main = each("rest_blocks", lambda i: F.xxhash64("shard", F.lit("main"), "own", i.cast("long")), lambda i: F.lit(0))
    rest = F.concat(each("main_blocks", lambda i: F.xxhash64("shard", F.lit("main"), i.cast("long"), "own"), lambda i: F.lit(1)),
                    each("rest_blocks", among_rest, lambda i: F.when(F.col("own") == i, -1).otherwise(F.col("own"))))
    return rows.select("doc_id", F.inline(F.when(F.col("in_main"), main).otherwise(rest)))


def _by_task(rows: DataFrame) -> DataFrame:
    return rows.repartition("task").sortWithinPartitions("task")


def _points(batches: Iterator[pa.RecordBatch], words: int, keys: int) -> Iterator[pa.RecordBatch]:
    factors = np.random.default_rng(11).integers(1, 2**63, (keys * KEY_HASHES, 1), np.uint64) | np.uint64(1)
    for batch in batches:
        sizes, set_a, set_b, shards, points = [], [], [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py(), words)
            sizes.append(len(shingles))
            set_a.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
            set_b.append(int((shingles * (shingles >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64).view(np.int64)))
            shards.append(_shard_keys(shingles, factors, keys) if len(shingles) else [])
            points.append(_point(shingles, GROUPS).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(set_a, pa.int64()), pa.array(set_b, pa.int64()),
             pa.array(shards, pa.list_(pa.int64())), pa.array(points, pa.binary())],
            ["doc_id", "n_shingles", "set_a", "set_b", "keys", "point"])


def _shard_keys(shingles: np.ndarray, factors: np.ndarray, keys: int) -> np.ndarray:
    """One key for every ``KEY_HASHES`` min-hashes of the set."""
    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for part in range(0, len(shingles), 4096):
        low = np.minimum(low, (shingles[part : part + 4096] * factors).min(axis=1))
    mixed = np.arange(1, keys + 1, dtype=np.uint64)
    for column in low.reshape(keys, KEY_HASHES).T:
        mixed = (mixed ^ column) * _MIX
        mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def _point(shingles: np.ndarray, groups: int) -> np.ndarray:
    return np.bincount((shingles >> np.uint64(40)).astype(np.int64) % groups, minlength=groups).astype(np.int32)


class RTree:
    """Points packed into leaves by set size; every node keeps the maximum of
    each coordinate and the smallest set size below it."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((points[:, 0], sizes))
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > FAN_OUT or len(self.levels) == 1:
            high, low = self.levels[-1]
            starts = np.arange(0, len(low), FAN_OUT)
            self.levels.append((np.maximum.reduceat(high, starts), np.minimum.reduceat(low, starts)))

    def pairs(self, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Index pairs whose overlap bound reaches the threshold, leaf by leaf."""
        points, sizes = self.levels[0]
        for leaf in range(len(self.levels[1][1])):
            high, low = self.levels[1][0][leaf], self.levels[1][1][leaf]
            near = np.arange(len(self.levels[-1][1]))
            for level in range(len(self.levels) - 1, 0, -1):
                near = near[_reaches(high, self.levels[level][0][near], low + self.levels[level][1][near], percent)]
                near = (near[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                near = near[near < len(self.levels[level - 1][1])]
            first = leaf * FAN_OUT
            near = near[near > first]
            for i in range(first, min(first + FAN_OUT, len(sizes))):
                other = near[near > i]
                other = other[_reaches(points[i], points[other], sizes[i] + sizes[other], percent)]
                if len(other):
                    yield np.full(len(other), self.order[i]), self.order[other]


def _reaches(point: np.ndarray, points: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether the summed coordinate minima allow the similarity."""
    return np.minimum(point, points).sum(axis=1, dtype=np.int64) * (100 + percent) >= percent * sizes


class Forest:
    """Disjoint sets over ``0..n-1``; the root is the smallest index."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Mask of the pairs that are not known to be in one set."""
        while (self.parent[self.parent] != self.parent).any():
            self.parent = self.parent[self.parent]
        return self.parent[a] != self.parent[b]

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)


def _tasks(table: pa.Table) -> Iterator[tuple[int, int]]:
    tasks = table.column("task").to_numpy()
    cuts = np.flatnonzero(np.concatenate(([True], tasks[1:] != tasks[:-1], [True])))
    return zip(cuts[:-1].tolist(), cuts[1:].tolist())


def _connect(points, sizes, blocks, percent, linked) -> Forest:
    """Joins all pairs that the tree leaves over, that are from different
    blocks (if the task holds two) and for which ``linked(a, b)`` holds."""
    forest = Forest(len(sizes))
    for a, b in RTree(points, sizes).pairs(percent):
        keep = ((blocks[a] != blocks[b]) | (blocks[a] < 0)) & forest.apart(a, b)
        for i, j in zip(a[keep].tolist(), b[keep].tolist()):
            if forest.root(i) != forest.root(j) and linked(i, j):
                forest.join(i, j)
    return forest


def _links(ids: np.ndarray, forest: Forest) -> pa.RecordBatch:
    roots = np.fromiter(map(forest.root, range(len(ids))), np.int64, len(ids))
    own = roots != np.arange(len(ids))
    return pa.RecordBatch.from_arrays([pa.array(ids[own]), pa.array(ids[roots[own]])], ["a", "b"])


def _candidate_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "task"):
        ids, sizes, blocks = (table.column(c).to_numpy() for c in ("doc_id", "n_shingles", "block"))
        points = np.frombuffer(b"".join(table.column("point").to_pylist()), np.int32).reshape(-1, GROUPS)
        for start, end in _tasks(table):
            forest = _connect(points[start:end], sizes[start:end], blocks[start:end], percent, lambda i, j: True)
            yield _links(ids[start:end], forest)


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py(), words).tobytes() for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])


def _verified_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "task"):
        ids, blocks = table.column("doc_id").to_numpy(), table.column("block").to_numpy()
        column = table.column("shingles")
        for start, end in _tasks(table):
            sets = [np.frombuffer(column[i].as_py(), np.uint64) for i in range(start, end)]

            def linked(i: int, j: int) -> bool:
                total = len(sets[i]) + len(sets[j])
                both = np.concatenate((sets[i], sets[j]))
                both.sort()
                return np.count_nonzero(both[1:] == both[:-1]) * (100 + percent) >= percent * total

            points = np.stack([_point(s, FINE_GROUPS) for s in sets])
            sizes = np.fromiter(map(len, sets), np.int64, len(sets))
            yield _links(ids[start:end], _connect(points, sizes, blocks[start:end], percent, linked))
