"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Anchors meet all rows in tiles of bounded size, and each tile passes on only the
few scores that can still matter.  These travel under the key (anchor, falling
score, id), sorted within partitions.  One pass over the sorted stream opens a
window at each positive and hands it the negatives that follow, so no anchor's
scores are ever gathered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halyard.llm.whitening import vector_rows
from halyard.session import ensure_checkpoint_dir

ROWS_PER_TILE = 4096
ANCHORS_PER_TILE = 65_536
#: Scores held at once while a tile is compared.
SCORES_AT_ONCE = 2_000_000
PAIRS = "anchor_id long, other_id long, score long"


def fixed_point(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector, mark``: components rounded down to whole multiples of ``1 / scale``; incomplete rows dropped."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return (rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))
            .withColumn("mark", F.xxhash64("label", "vector")))


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows: as floating point while all sums fit, else as integers."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2**53 else a @ b.T


def leading(anchor: np.ndarray, fits: np.ndarray, count: int) -> np.ndarray:
    """Of entries grouped by ``anchor``, mark the first ``count`` of each group that ``fits``."""
    seen = np.cumsum(fits)
    first = np.r_[True, anchor[1:] != anchor[:-1]][:anchor.size]
    before = np.maximum.accumulate(np.where(first, seen - fits, 0))
    return fits & (seen - before <= count)


def compare_tiles(anchors: DataFrame, rows: DataFrame, choose: Callable) -> DataFrame:
    """``anchor_id, other_id, score`` that ``choose`` keeps, with every anchor compared to every row of its vector's length.

    ``choose(table of anchors, scores, same label, same row)`` marks scores of a
    part of one tile; rows come in the order of their ids.
    """
    tiles = -(-anchors.count() // ANCHORS_PER_TILE) or 1
    groups = -(-rows.count() // ROWS_PER_TILE) or 1
    key = ["tile", "part", "size"]
    size = F.size("vector").alias("size")
    every = lambda count: F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))
    spread_rows = rows.select("*", size, F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("part"),
                              F.explode(every(tiles)).alias("tile"))
    # Both sides come from one table; new names keep their columns apart.
    renamed = anchors.select(*[F.col(c).alias(c) for c in anchors.columns])
    spread_anchors = renamed.select("*", size, F.pmod(F.xxhash64("vec_id", F.lit("tile")), F.lit(tiles)).alias("tile"),
                                        F.explode(every(groups)).alias("part"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            ids, marks = right.column("vec_id").to_numpy(), right.column("mark").to_numpy()
            order = np.lexsort((marks, ids))
            order = order[np.r_[True, ids[order][1:] != ids[order][:-1]]]
            ids, labels = ids[order], right.column("label").to_numpy()[order]
            vectors = vector_rows(right.column("vector").combine_chunks())[order]
            step = max(1, SCORES_AT_ONCE // ids.size)
            for start in range(0, left.num_rows, step):
                part = left.slice(start, step)
                own = part.column("vec_id").to_numpy()
                scores = inner_products(vector_rows(part.column("vector").combine_chunks()), vectors)
                same = part.column("label").to_numpy()[:, None] == labels
                a, b = choose(part, scores, same, own[:, None] == ids)
                found.append((own[a], ids[b], scores[a, b]))
        columns = [np.concatenate([f[k] for f in found]) if found else np.empty(0, np.int64) for k in range(3)]
        return pa.table(columns, names=["anchor_id", "other_id", "score"])

    return spread_anchors.groupBy(*key).cogroup(spread_rows.groupBy(*key)).applyInArrow(compare, PAIRS)


def mine_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256) -> DataFrame:
    """Up to ``negatives`` rows of other labels for each anchor and each of its ``positives`` best rows of its own label.

    ``vectors`` has ``vec_id, label, embedding``; ``anchors`` holds the ``vec_id`` of the
    anchors.  A negative scores at most as much as the positive and at least
    ``least_percent`` of it, so a positive below zero has none.  Scores are inner
    products of the components in units of ``1 / scale``; of equal scores the smaller
    id comes first.  Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without an id, a label or a complete finite vector take no part, and
    vectors of different lengths never meet.  Rows that repeat a ``vec_id`` count once.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = fixed_point(vectors, scale).checkpoint()
    chosen = (rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")
              .groupBy("vec_id").agg(F.min_by(F.struct("label", "vector"), "mark").alias("row")).select("vec_id", "row.*"))

    def best_positives(part: pa.Table, scores: np.ndarray, same: np.ndarray, itself: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fitting = same & ~itself
        lowest = np.iinfo(np.int64).min
        limit = np.partition(np.where(fitting, scores, lowest), -min(positives, scores.shape[1]), axis=1)[:, -min(positives, scores.shape[1])]
        a, b = np.nonzero(fitting & (scores >= limit[:, None]))
        order = np.lexsort((b, -scores[a, b], a))
        kept = order[leading(a[order], np.ones(a.size, bool), positives)]
        return a[kept], b[kept]

    def near_negatives(part: pa.Table, scores: np.ndarray, same: np.ndarray, itself: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        windows = np.full((part.num_rows, positives), -1, np.int64)
        for k, own in enumerate(part.column("windows").to_pylist()):
            windows[k, :len(own)] = own
        least = np.where(windows < 0, np.iinfo(np.int64).max // 100, windows).min(axis=1) * least_percent
        a, b = np.nonzero(~same & (scores <= windows.max(axis=1)[:, None]) & (100 * scores >= least[:, None]))
        order = np.lexsort((b, -scores[a, b], a))
        a, b = a[order], b[order]
        found, kept = scores[a, b], np.zeros(a.size, bool)
        for window in windows.T:
            kept |= leading(a, (found <= window[a]) & (100 * found >= least_percent * window[a]), negatives)
        return a[kept], b[kept]

    def first_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, count = None, 0
        for batch in batches:
            kept = []
            for own in batch.column(0).to_pylist():
                anchor, count = own, (count + 1 if own == anchor else 1)
                kept.append(count <= positives)
            yield batch.filter(pa.array(kept, pa.bool_()))

    def open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for own, other, score, is_negative in zip(*(c.to_pylist() for c in batch.columns)):
                if own != anchor:
                    anchor, windows = own, []
                if not is_negative:
                    windows.append([other, score, 0])
                    continue
                for window in windows:
                    if window[2] < negatives and 100 * score >= least_percent * window[1]:
                        window[2] += 1
                        out.append((own, window[0], window[2], other, window[1], score))
            columns = list(zip(*out)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if k == 2 else pa.int64()) for k, c in enumerate(columns)],
                                             names=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    ranked = ["anchor_id", F.desc("score"), "other_id"]
    best = (compare_tiles(chosen, rows, best_positives).repartition("anchor_id").sortWithinPartitions(*ranked)
            .mapInArrow(first_positives, PAIRS).checkpoint())
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("windows"))
    near = compare_tiles(chosen.join(windows, "vec_id"), rows, near_negatives)
    # At equal scores the positive comes first, so its window is open for the negatives.
    stream = best.withColumn("is_negative", F.lit(False)).unionByName(near.withColumn("is_negative", F.lit(True)))
    return (stream.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "is_negative", "other_id")
            .mapInArrow(open_windows, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"))
