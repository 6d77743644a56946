"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

The score of two vectors is the inner product of their components as whole numbers.  Anchors are searched
in blocks of a fixed size, each against all rows, so no pair of rows is ever stored:

1. The anchors of a block are cut into groups of similar ones, and each group is joined by a minimum spanning tree.
2. A row's score at an anchor differs from its score at the tree's parent anchor by at most the distance of the
   two anchors times the row's length.  Going down a tree, each row therefore has a range for its score, and only rows whose
   range meets the anchor's window are scored again.
3. The first search finds each anchor's best rows of its own label, the positives.  They
   fix the windows of the second, which finds the negatives.  Tasks pass on only the leading rows of each window.

Ranges help as far as anchors lie close to each other.  Where nearly all rows stay open, one matrix product scores them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm.staging import new_folder, staged

#: Anchors that are searched in one pass over the rows (8 MB for 64 components), and anchors in one tree.
BLOCK_ANCHORS, TREE_ANCHORS = 16_384, 1024
#: Rows that are compared with a tree at a time.
ROWS = 2048
#: Squared lengths below this keep every inner product exact in a double.
EXACT = 2.0**53

_FOUND = "anchor int, vec_id long, score long"


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
         scale: float = 256.0) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` (a whole number) and ``embedding``; ``anchors`` tells which rows are anchors.  A
    component ``x`` counts as ``floor(scale * x)``.  An anchor's positives are its ``positives`` best other rows of the same
    label.  For each, the ``negatives`` best rows of other labels that score at least ``percent`` % of
    the positive and not more than it are returned, ``rank`` from 1.  Ties go to the smaller ``vec_id``.

    Rows with a NULL id, label, vector or component, or one that isn't finite, take no part.  Shorter
    vectors count as filled up with zeros.  Rows that are repeated whole count once.  A squared length
    of 2**53 or more raises an error, as scores would no longer be exact.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
    columns = [F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>")]
    rows = vectors.where(usable).select(*columns)
    chosen = staged(vectors.where(usable & anchors).select(*columns).distinct(), "anchors")
    blocks = chosen.count() // BLOCK_ANCHORS + 1
    folder = new_folder(vectors.sparkSession, "hard-negatives")
    for block in range(blocks):
        part = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        found = _mined(rows, part.toArrow(), positives, negatives, percent, scale)
        found.write.parquet(f"{folder}/block={block}")
    return vectors.sparkSession.read.schema(found.schema).parquet(f"{folder}/block=*")


def _mined(rows: DataFrame, anchors: pa.Table, positives: int, negatives: int, percent: int, scale: float) -> DataFrame:
    """:func:`mine` for one block of anchors."""
    spark = rows.sparkSession
    trees = forest(anchors, scale)
    every = np.full((1, len(anchors)), np.inf)
    own = _leaders(_search(rows, trees, -every, every, True, positives, scale), positives, "anchor").toArrow()
    anchor, rank, score = (own.column(c).to_numpy() for c in ("anchor", "rank", "score"))
    low, high = np.full((positives, len(anchors)), np.inf), np.full((positives, len(anchors)), -np.inf)
    low[rank - 1, anchor], high[rank - 1, anchor] = -(-percent * score // 100), score

    ids = np.concatenate([tree.ids for tree in trees]) if trees else np.empty(0, np.int64)
    pairs = F.broadcast(spark.createDataFrame(pa.table({
        "anchor": anchor, "anchor_id": ids[anchor], "positive_id": own.column("vec_id"), "positive_score": score}),
        "anchor int, anchor_id long, positive_id long, positive_score long"))
    found = _search(rows, trees, low, high, False, negatives, scale).join(pairs, "anchor").where(
        (F.col("score") <= F.col("positive_score")) & (100 * F.col("score") >= percent * F.col("positive_score")))
    return _leaders(found, negatives, "anchor", "positive_id", "positive_score").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _leaders(found: DataFrame, count: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


class Tree:
    """Anchors joined by a minimum spanning tree; ``levels`` lists them by their distance from the root."""

    def __init__(self, first: int, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        self.first, self.ids, self.labels, self.points = first, ids, labels, points
        squares = np.einsum("ij,ij->i", points, points)
        self.parent, depth = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
        apart, outside = np.full(len(ids), np.inf), np.ones(len(ids), bool)
        node, outside[0] = 0, False
        while outside.any():
            distance = squares + squares[node] - 2 * (points @ points[node])
            closer = outside & (distance < apart)
            apart[closer], self.parent[closer] = distance[closer], node
            node = int(np.where(outside, apart, np.inf).argmin())
            outside[node], depth[node] = False, depth[self.parent[node]] + 1
        apart[0] = 0
        self.edge = np.sqrt(apart) * (1 + 1e-9)
        self.levels = [np.flatnonzero(depth == d) for d in range(depth.max() + 1)]

    def scores(self, rows: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """(anchor, row, score) of the ``wanted`` pairs whose score lies in the anchor's window ``low`` to ``high``."""
        lengths = np.sqrt(np.einsum("ij,ij->i", rows, rows)) * (1 + 1e-9)
        middle, slack = np.zeros(wanted.shape), np.zeros(wanted.shape)
        for depth, nodes in enumerate(self.levels):
            open_pairs = wanted[nodes]
            if depth:
                near, spread = middle[self.parent[nodes]], slack[self.parent[nodes]] + self.edge[nodes, None] * lengths
                open_pairs = open_pairs & (near + spread >= low[nodes, None]) & (near - spread <= high[nodes, None])
                middle[nodes], slack[nodes] = near, spread
            node, row = np.nonzero(open_pairs)
            if depth and 32 * len(node) < open_pairs.size:
                node = nodes[node]
                exact = np.einsum("ij,ij->i", self.points[node], rows[row])
                middle[node, row], slack[node, row] = exact, 0
            else:
                middle[nodes], slack[nodes] = self.points[nodes] @ rows.T, 0
                node = nodes[node]
                exact = middle[node, row]
            inside = (exact >= low[node]) & (exact <= high[node])
            yield node[inside], row[inside], exact[inside]


def forest(anchors: pa.Table, scale: float) -> list[Tree]:
    """Trees over ``anchors (vec_id, label, embedding)``, cut along the signs of the first components."""
    column = anchors.column("embedding").combine_chunks()
    points = matrix(column, max(map(len, column), default=0), scale)
    order = np.lexsort((points[:, :16] > 0).T) if points.size else np.arange(len(points))
    ids, labels = (anchors.column(c).to_numpy()[order] for c in ("vec_id", "label"))
    return [Tree(i, ids[i : i + TREE_ANCHORS], labels[i : i + TREE_ANCHORS], points[order[i : i + TREE_ANCHORS]])
            for i in range(0, len(ids), TREE_ANCHORS)]


def matrix(vectors: pa.ListArray, width: int, scale: float) -> np.ndarray:
    """Whole-number components, a row for each vector, cut or filled up with zeros to ``width``."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    whole = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False))
    rows = np.zeros((len(lengths), width))
    kept = place < width
    rows[np.repeat(np.arange(len(lengths)), lengths)[kept], place[kept]] = whole[kept]
    if len(rows) and width and np.einsum("ij,ij->i", rows, rows).max() >= EXACT:
        raise OverflowError("a vector is too long for exact scores; use a smaller scale")
    return rows


def _search(rows: DataFrame, trees: list[Tree], low: np.ndarray, high: np.ndarray, same_label: bool, count: int,
            scale: float) -> DataFrame:
    """For each anchor, the rows that are among a task's ``count`` best in one of the anchor's windows.

    ``low`` and ``high`` have a row for each window and a column for each anchor.
    """
    shared = rows.sparkSession.sparkContext.broadcast((trees, low, high))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, low, high = shared.value
        low = low.copy()
        empty = np.empty(0, np.int64)
        held = [(empty, empty, empty)] * len(trees)
        for batch in batches:
            for start in range(0, batch.num_rows if trees else 0, ROWS):
                part = batch.slice(start, ROWS)
                ids, labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
                points = matrix(part.column("embedding"), trees[0].points.shape[1], scale)
                for i, tree in enumerate(trees):
                    span = slice(tree.first, tree.first + len(tree.ids))
                    wanted = ((tree.labels[:, None] == labels) == same_label) & (tree.ids[:, None] != ids)
                    pairs = [held[i], *((node, ids[row], score.astype(np.int64)) for node, row, score in tree.scores(
                        points, wanted, low[:, span].min(axis=0), high[:, span].max(axis=0)))]
                    held[i] = leading(*map(np.concatenate, zip(*pairs)), low[:, span], high[:, span], count)
        for tree, (node, ids, score) in zip(trees, held):
            yield pa.RecordBatch.from_arrays([pa.array((node + tree.first).astype(np.int32)), pa.array(ids), pa.array(score)],
                                             ["anchor", "vec_id", "score"])

    return rows.mapInArrow(run, _FOUND)


def leading(node: np.ndarray, ids: np.ndarray, score: np.ndarray, low: np.ndarray, high: np.ndarray,
            count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows among the ``count`` best of their anchor in any window.

    A window that is full has its lower end in ``low`` raised to its last score.
    """
    order = np.lexsort((ids, -score, node))
    node, ids, score = node[order], ids[order], score[order]
    repeated = np.zeros(len(node), bool)
    repeated[1:] = (node[1:] == node[:-1]) & (ids[1:] == ids[:-1]) & (score[1:] == score[:-1])
    node, ids, score = node[~repeated], ids[~repeated], score[~repeated]
    kept = np.zeros(len(node), bool)
    for lowest, highest in zip(low, high):
        inside = np.flatnonzero((score >= lowest[node]) & (score <= highest[node]))
        owner = node[inside]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        kept[inside[rank < count]] = True
        last = inside[rank == count - 1]
        lowest[node[last]] = score[last]
    return node[kept], ids[kept], score[kept]
