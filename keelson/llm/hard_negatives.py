"""Hard negatives for contrastive training: rows of another label that score just below an anchor's best matches.

Rows lie in blocks. In each block a cover tree holds them: a node's centre
stands for all rows within its covering radius, and the radii halve from level
to level. Every vector gets one more component that gives all of them the same
norm, so that the distance from a centre bounds the inner product with any row
below it. Anchors descend a tree together, best node first, and leave out nodes
whose bounds lie outside their score windows; leaves are compared exactly.
"""

from __future__ import annotations

import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from keelson.session import fresh_path

BLOCK = 8192   # rows in a tree
SPAN = 1024    # anchors that descend a tree together
LEAF = 64      # rows that are not worth dividing
CELLS = 4_000_000  # scores held at a time
LEAST, MOST = -(1 << 63), (1 << 63) - 1  # of a long

FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


class Node(NamedTuple):
    centre: np.ndarray
    radius: float
    below: list
    rows: np.ndarray | None  # of a leaf


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; missing components of short ones are 0."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def inner_products(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact scores of whole-numbered vectors; those beyond a long become the greatest or the smallest one."""
    most = math.prod(max(1.0, float(np.linalg.norm(v, axis=1).max())) for v in (anchors, vectors))  # of any partial sum
    if most < 1 << 52:
        return (anchors @ vectors.T).astype(np.int64)
    if most < 1 << 62:
        return anchors.astype(np.int64) @ vectors.astype(np.int64).T
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(anchors) @ whole(vectors).T, LEAST, MOST).astype(np.int64)


def cover_tree(points: np.ndarray, rows: np.ndarray, centre: int) -> Node:
    """A node over `rows` of points.

    Its children are rows more than half its radius apart that cover all others
    within that distance. Rows that need too many children form a leaf.
    """
    away = np.linalg.norm(points[rows] - points[centre], axis=1)
    radius = float(away.max())
    if len(rows) > LEAF and radius:
        centres, home, most = [centre], np.zeros(len(rows), np.int64), math.isqrt(len(rows))
        while away.max() > radius / 2 and len(centres) <= most:
            centres.append(rows[away.argmax()])
            near = np.linalg.norm(points[rows] - points[centres[-1]], axis=1)
            home[near < away] = len(centres) - 1
            away = np.minimum(away, near)
        if len(centres) <= most:
            return Node(points[centre, :-1], radius, [cover_tree(points, rows[home == i], c) for i, c in enumerate(centres)], None)
    return Node(points[centre, :-1], radius, [], rows)


def search(vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, anchor_ids: np.ndarray,
           anchor_labels: np.ndarray, own: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, count: int) -> tuple:
    """The first `count` rows in each window, as window numbers, row numbers and scores.

    Window i belongs to anchor own[i] and takes scores from low[i] to high[i] of
    other rows with the anchor's label, or of rows with another label.
    """
    norms = (vectors ** 2).sum(1)
    points = np.concatenate([vectors, np.sqrt(norms.max() - norms)[:, None]], axis=1)
    length = np.linalg.norm(anchors, axis=1)
    slack = 1e-6 * (1 + length * math.sqrt(norms.max()))  # covers rounding
    best = np.full((len(own), count), LEAST)
    floor, found = low.copy(), []
    ceiling = np.where(high < MOST, high, np.inf)

    def live(node: Node) -> tuple[np.ndarray, float]:
        middle, reach = anchors @ node.centre, length * node.radius + slack
        top = (middle + reach)[own]
        at = np.flatnonzero((top >= floor) & ((middle - reach)[own] <= ceiling))
        return at, -float(top[at].max()) if len(at) else 0.0

    def verify(at: np.ndarray, rows: np.ndarray) -> None:
        used, of = np.unique(own[at], return_inverse=True)
        right = anchor_labels[used][:, None] == labels[rows]
        right = right & (anchor_ids[used][:, None] != ids[rows]) if same else ~right
        scores = np.where(right, inner_products(anchors[used], vectors[rows]), LEAST)[of]
        scores[(scores < floor[at][:, None]) | (scores > high[at][:, None])] = LEAST
        best[at] = np.partition(np.concatenate([best[at], scores], axis=1), -count, axis=1)[:, -count:]
        floor[at] = np.maximum(floor[at], best[at].min(1))
        w, r = np.nonzero((scores >= floor[at][:, None]) & (scores > LEAST))
        found.append((at[w], rows[r], scores[w, r]))
        if sum(len(f[0]) for f in found) > CELLS:
            found[:] = [first(found)]

    def first(parts: list) -> tuple:
        w, r, s = (np.concatenate(c) for c in zip(*parts))
        by = np.lexsort([ids[r], -s, w])
        w, r, s = w[by], r[by], s[by]
        place = np.arange(len(w)) - np.searchsorted(w, w)
        return w[place < count], r[place < count], s[place < count]

    root = cover_tree(points, np.arange(len(vectors)), 0)
    queue = [(0.0, 0, root)]
    pushed = 0
    while queue:
        node = heapq.heappop(queue)[2]
        at, _ = live(node)
        if node.rows is not None:
            step = max(1, CELLS // len(node.rows))
            for i in range(0, len(at), step):
                verify(at[i:i + step], node.rows)
        elif len(at):
            for child in node.below:
                inside, order = live(child)
                if len(inside):
                    pushed += 1
                    heapq.heappush(queue, (order, pushed, child))
    at, r, scores = first(found) if found else (np.zeros(0, np.int64),) * 3
    if scores.max(initial=0) == MOST:
        raise OverflowError("The score of an anchor and a positive does not fit into a long")
    return at, r, scores


def best_in_windows(rows: DataFrame, anchors: DataFrame, same: bool, count: int) -> DataFrame:
    """The first `count` rows by score, then vec_id, in each of the anchors' windows.

    Anchors have an array `windows` of (positive_id, positive_score, low, high).
    All anchors meet all rows, block by block: a task holds BLOCK rows and SPAN
    anchors whatever the size of the tables.
    """
    blocks, spans = (max(1, math.ceil(n / size)) for n, size in ((rows.count(), BLOCK), (anchors.count(), SPAN)))
    # Integers on both sides: equal numbers of different types would be dealt to different tasks.
    block, span = (F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int") for seed, n in ((1, blocks), (2, spans)))
    rows = rows.withColumn("block", block).withColumn("span", F.explode(F.sequence(F.lit(0), F.lit(spans - 1))))
    anchors = anchors.withColumn("span", span).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def compare(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        ids, anchor_ids = (t.column("vec_id").to_numpy() for t in (rows, anchors))
        windows = anchors.column("windows").combine_chunks()
        w = windows.flatten()
        own = np.repeat(np.arange(len(windows)), np.diff(windows.offsets.to_numpy()))
        columns = [np.zeros(0, np.int64)] * 5
        if len(ids) and len(own):
            width = max(max(t.column("vector").combine_chunks().value_lengths().to_numpy()) for t in (rows, anchors))
            at, r, score = search(
                matrix(rows.column("vector"), width), ids, rows.column("label").to_numpy(), matrix(anchors.column("vector"), width), anchor_ids,
                anchors.column("label").to_numpy(), own, *(w.field(c).to_numpy() for c in ("low", "high")), same, count)
            columns = [anchor_ids[own[at]], *(w.field(c).to_numpy()[at] for c in ("positive_id", "positive_score")), ids[r], score]
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score", "vec_id", "score"), map(pa.array, columns))))

    found = anchors.groupBy("block", "span").cogroup(rows.groupBy("block", "span")).applyInArrow(lambda a, r: compare(r, a), FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, share: int = 80, scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    `rows` has vec_id, label and embedding, and `anchor` marks the rows to mine
    for. Components become floor(scale * x), so scores are whole numbers. They
    are exact, and a positive's must fit into a long. An anchor's positives are
    the other rows of its label that score highest. A positive's negatives are
    the first rows of other labels that score at least `share` percent of the
    positive's score, and no more than it. Ties go to the smaller vec_id.

    Rows with a null vec_id or label, or a vector that is null or has a null or
    non-finite component, take no part. A repeated vec_id counts once, with its
    smallest label and vector. Missing components of shorter vectors count as 0.
    """
    number = F.col("embedding").cast("array<double>")
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # From 2^53 on every double is whole, and may be too large for the long that floor gives.
    vector = F.transform(number, lambda x: F.when(F.abs(x * scale) < 1 << 53, F.floor(x * scale).cast("double")).otherwise(x * scale))
    whole = (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
             .select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector"),
                                                           F.coalesce(anchor, F.lit(False)).alias("anchor")).alias("row"))
             .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))
    path = fresh_path(rows.sparkSession, "vectors")
    whole.write.parquet(path)
    anchors, whole = (rows.sparkSession.read.parquet(path) for _ in range(2))
    anchors, whole = anchors.where("anchor").drop("anchor"), whole.drop("anchor")

    every = F.struct(*(F.lit(v).cast("long").alias(c) for c, v in (
        ("positive_id", 0), ("positive_score", 0), ("low", LEAST), ("high", MOST))))
    path = fresh_path(rows.sparkSession, "positives")
    best_in_windows(whole, anchors.withColumn("windows", F.array(every)), True, positives).write.parquet(path)
    low = F.ceil(F.col("score").cast("decimal(20)") * share / 100).cast("long")
    windows = (rows.sparkSession.read.parquet(path).where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id"))
               .agg(F.collect_list(F.struct(F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                                            low.alias("low"), F.col("score").alias("high"))).alias("windows")))
    found = best_in_windows(whole, anchors.join(windows, "vec_id"), False, negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
