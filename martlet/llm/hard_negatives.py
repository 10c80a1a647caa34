"""Hard negatives: rows of another label that score almost as high as a positive.

Scores are integer inner products of anchors with all rows. Anchors are few
rows that the caller names; they go to the executors in groups of bounded
size, and every task multiplies its rows with them tile by tile, by Strassen's
recursion on whole numbers. A task keeps only the best rows of each anchor in
a small table that can be merged with another task's. One pass over all rows
finds each anchor's positives; a second finds, for each of them, the best rows
of other labels within a window below its score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.batches import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80
LEAF = 32
TILE = 1024
ANCHOR_BYTES = 32_000_000
EXACT = 2.0 ** 53
LOWEST = np.iinfo(np.int64).min


def strassen(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by seven half-size products a step.

    Odd sides get a row or column of zeros. Sums are whole numbers, so nothing
    is rounded; a result beyond 64 bits wraps around. Small products run in
    double precision where their sums stay below 2^53 and are exact as well.
    """
    (rows, inner), cols = left.shape, right.shape[1]
    if min(rows, inner, cols) <= LEAF:
        if not left.size or not right.size:
            return np.zeros((rows, cols), np.int64)
        largest = float(np.abs(left.astype(np.float64)).max()) * float(np.abs(right.astype(np.float64)).max())
        if largest * inner < EXACT:
            return (left.astype(np.float64) @ right.astype(np.float64)).astype(np.int64)
        return left @ right
    left = np.pad(left, ((0, rows % 2), (0, inner % 2)))
    right = np.pad(right, ((0, inner % 2), (0, cols % 2)))
    (a, b), (c, d) = (np.hsplit(half, 2) for half in np.vsplit(left, 2))
    (e, f), (g, h) = (np.hsplit(half, 2) for half in np.vsplit(right, 2))
    diagonal = strassen(a + d, e + h)
    lower, upper = strassen(c + d, e), strassen(a, f - h)
    second, first = strassen(d, g - e), strassen(a + b, h)
    product = np.block([[diagonal + second - first + strassen(b - d, g + h), upper + first],
                        [lower + second, diagonal - lower + upper + strassen(c - a, e + f)]])
    return product[:rows, :cols]


class Best:
    """The best ``size`` rows of each slot, by score and then by smaller key."""

    def __init__(self, slots: int, size: int):
        self.size = size
        self.slot, self.score, self.key = (np.empty(0, np.int64) for _ in range(3))
        self.least = np.full(slots, LOWEST)  # what a row must reach to get in

    def add(self, scores: np.ndarray, allowed: np.ndarray, keys: np.ndarray, first_slot: int) -> None:
        """Offer a tile: ``scores`` of slots by rows, of which only ``allowed`` ones count."""
        least = self.least[first_slot:first_slot + len(scores)]
        if scores.shape[1] > self.size:
            # Of one tile, too, only the best can get in.
            own = np.partition(np.where(allowed, scores, LOWEST), -self.size, axis=1)[:, -self.size]
            least = np.maximum(least, own)
        slot, row = np.nonzero(allowed & (scores >= least[:, None]))
        if len(slot):
            self.merge(slot + first_slot, scores[slot, row], keys[row])

    def merge(self, slot: np.ndarray, score: np.ndarray, key: np.ndarray) -> None:
        slot, score, key = (np.concatenate(pair) for pair in zip(
            (self.slot, self.score, self.key), (slot, score, key)))
        order = np.lexsort((key, ~score, slot))
        slot = slot[order]
        starts = np.flatnonzero(np.append(True, slot[1:] != slot[:-1]))
        place = np.arange(len(slot)) - np.repeat(starts, np.diff(np.append(starts, len(slot))))
        kept = place < self.size
        self.slot, self.score, self.key = slot[kept], score[order][kept], key[order][kept]
        last = place[kept] == self.size - 1
        self.least[self.slot[last]] = self.score[last]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    found = np.zeros((len(column), width), np.int64)
    found[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return found


def _best_of_all(rows: DataFrame, anchors: DataFrame, windows: bool, size: int, percent: int) -> DataFrame:
    """``anchor``, ``number``, ``score`` and ``key`` of each task's best rows.

    ``number`` says which of an anchor's positives a row is a negative to;
    without ``windows``, the rows are the positives themselves.
    """
    count, width = anchors.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, rows.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    groups = max(-(-count * (width + 2 * POSITIVES) * 8 // ANCHOR_BYTES), 1)

    def search(group: int) -> DataFrame:
        own = anchors.where(F.pmod(F.xxhash64("key"), F.lit(groups)) == group).toArrow().combine_chunks()
        names = own["key"].to_numpy()
        labels = own["label"].to_numpy()
        vectors = _matrix(own["vector"].chunk(0), width) if len(own) else np.zeros((0, width), np.int64)
        highest = _matrix(own["scores"].chunk(0), POSITIVES) if windows and len(own) else None
        numbers = (np.arange(POSITIVES) < own["scores"].combine_chunks().value_lengths().to_numpy()[:, None]
                   if windows and len(own) else None)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = [Best(len(names), size) for _ in range(POSITIVES if windows else 1)]
            for batch in batches:
                for start in range(0, batch.num_rows, TILE):
                    tile = batch.slice(start, TILE)
                    keys, label = (tile.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
                    right = np.ascontiguousarray(_matrix(tile.column(2), width).T)
                    for first in range(0, len(names), TILE):
                        part = slice(first, first + TILE)
                        scores = strassen(vectors[part], right)
                        same = labels[part, None] == label
                        if not windows:
                            best[0].add(scores, same & (names[part, None] != keys), keys, first)
                            continue
                        for number, found in enumerate(best):
                            top = highest[part, number, None]
                            # percent * top <= 100 * score, without leaving 64 bits
                            least = top - top // 100 * (100 - percent) - top % 100 * (100 - percent) // 100
                            found.add(scores, ~same & numbers[part, number, None] & (scores <= top)
                                      & (scores >= least), keys, first)
            for number, found in enumerate(best):
                if len(found.slot):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names[found.slot]), pa.array(np.full(len(found.slot), number, np.int32)),
                         pa.array(found.score), pa.array(found.key)], names=["anchor", "number", "score", "key"])

        return rows.mapInArrow(run, "anchor bigint, number int, score bigint, key bigint")

    found = search(0)
    for group in range(1, groups):
        found = found.union(search(group))
    best_first = Window.partitionBy("anchor", "number").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= size)


def mine(rows: DataFrame, is_anchor: Column, vector: str = "embedding", label: str = "label",
         key: str = "vec_id", negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """The hardest negatives to the best positives of each anchor.

    ``is_anchor`` is a condition on ``rows`` that names the anchors. Components
    are multiplied by 256 and rounded down. An anchor's positives are the five
    other rows of its label that score highest with it, fewer if there are no
    more; ties go to the smaller key. For each, the result has the
    ``negatives`` best rows of other labels that score from ``least_percent``
    of the positive's score up to all of it: ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows take no part if their key, label or vector is null or a component is
    null or not finite. Of vectors of different lengths, the shorter one counts
    as ending in zeros. Rows that share a key count as one, the smallest by
    label and vector. Keys and labels are whole numbers. Scores are exact
    within 64 bits. An empty table, or one without anchors, gives no rows.
    """
    value = F.col(f"`{vector}`")
    usable = (F.col(f"`{key}`").isNotNull() & F.col(f"`{label}`").isNotNull() & value.isNotNull()
              & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    scaled = F.transform(value, lambda x: F.floor(x.cast("double") * SCALE).cast("bigint"))
    own = rows.where(usable).select(F.col(f"`{key}`").cast("bigint").alias("key"), F.struct(
        F.col(f"`{label}`").cast("bigint").alias("label"), scaled.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).alias("row"))
    own = stored(own.groupBy("key").agg(F.min("row").alias("row")).select("key", "row.*"), "scaled-vectors")
    anchors = own.where("is_anchor").drop("is_anchor")
    own = own.drop("is_anchor")

    positives = stored(_best_of_all(own, anchors, False, POSITIVES, least_percent), "positives")
    scores = positives.groupBy(F.col("anchor").alias("key")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("scores"))
    anchors = stored(anchors.join(scores, "key").withColumn("scores", F.col("scores.score")), "anchors")
    found = _best_of_all(own, anchors, True, negatives, least_percent)
    return found.select("anchor", (F.col("number") + 1).alias("_positive"), "rank", F.col("key").alias("negative_id"),
                        F.col("score").alias("negative_score")).join(
        positives.select("anchor", F.col("rank").alias("_positive"), F.col("key").alias("positive_id"),
                         F.col("score").alias("positive_score")), ["anchor", "_positive"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
