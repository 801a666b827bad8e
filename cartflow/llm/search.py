"""Exact top-k search by inner product with block-at-a-time pruning.

Candidates are cut into blocks of neighbouring ids. A block keeps the largest and smallest
value of every component, which bound the score any of its vectors can reach. Each query
visits the blocks from the highest bound down and stops when the bound falls below the k-th
best score found, so the result is that of a full search.

Queries are searched in groups and candidates in parts. Each group meets each part on its own,
so no task reads all candidates, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.llm.common import stored

BLOCK_ROWS = 256
SHELF_ROWS = 4096
PART_ROWS = 4 * SHELF_ROWS
QUERY_ROWS = 4096


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Number lists as rows of ``width`` columns, shorter ones filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def top_scores(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per query the ``k`` best scores and their ids among ``vectors``, ties to smaller ids;
    a score of minus infinity marks an empty place. The query's own id is no candidate."""
    cuts = range(0, len(ids), BLOCK_ROWS)
    high = np.array([vectors[i : i + BLOCK_ROWS].max(axis=0) for i in cuts])
    low = np.array([vectors[i : i + BLOCK_ROWS].min(axis=0) for i in cuts])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(queries), k), -np.inf)
    best = np.full((len(queries), k), np.iinfo(np.int64).max)
    every = np.arange(len(queries))
    for visit in range(len(cuts)):
        block = order[:, visit]
        alive = bounds[every, block] >= scores[:, -1]
        if not alive.any():
            break
        for b in np.unique(block[alive]):
            rows = every[alive & (block == b)]
            there = slice(b * BLOCK_ROWS, (b + 1) * BLOCK_ROWS)
            new = queries[rows] @ vectors[there].T
            new[query_ids[rows, None] == ids[there]] = -np.inf
            both = np.hstack([scores[rows], new])
            names = np.hstack([best[rows], np.broadcast_to(ids[there], new.shape)])
            first = np.lexsort((names, -both), axis=1)[:, :k]
            scores[rows], best[rows] = np.take_along_axis(both, first, 1), np.take_along_axis(names, first, 1)
    return scores, best


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` the ``k`` rows of
    ``vectors`` with the highest inner product, all if there are fewer.

    Both tables have (vec_id, vector), ids being distinct and vectors free of nulls; a
    shorter vector counts as ending in zeros. Ties go to the smaller vec_id, and a row never
    finds its own id. Integer components give exact scores while these stay below 2^53.
    Without rows on either side the result is empty.
    """
    size = queries.count()
    groups, parts = max(1, -(-size // QUERY_ROWS)), max(1, -(-vectors.count() // PART_ROWS))

    def shelve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SHELF_ROWS):
                part = batch.slice(start, SHELF_ROWS)
                offsets = pa.array([0, part.num_rows], pa.int32())
                rows = pa.StructArray.from_arrays(part.columns, ["vec_id", "vector"])
                yield pa.record_batch([pa.ListArray.from_arrays(offsets, rows)], ["shelf"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, shelf in zip(batch.column("asked"), batch.column("shelf")):
                lists = [x.values.field("vector") for x in (asked, shelf)]
                width = max([0, *(n for x in lists for n in x.value_lengths().to_pylist())])
                ids = [x.values.field("vec_id").to_numpy() for x in (asked, shelf)]
                scores, best = top_scores(ids[0], matrix(lists[0], width), ids[1], matrix(lists[1], width), k)
                row, place = np.nonzero(scores > -np.inf)
                yield pa.record_batch([pa.array(ids[0][row]), pa.array(best[row, place]), pa.array(scores[row, place])], ["query_id", "vec_id", "score"])

    form = "vec_id long, vector array<double>"
    typed = [x.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")) for x in (vectors, queries)]
    shelves = typed[0].repartitionByRange("vec_id").sortWithinPartitions("vec_id").mapInArrow(shelve, f"shelf array<struct<{form.replace(' ', ':').replace(',:', ',')}>>")
    shelves = shelves.withColumn("part", F.pmod(F.xxhash64(F.col("shelf")[0]["vec_id"]), F.lit(parts)))
    shelves = shelves.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    asked = typed[1].groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group")).agg(F.collect_list(F.struct("vec_id", "vector")).alias("asked"))
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    found = stored(shelves.join(asked, ["group", "part"]).select("asked", "shelf").mapInArrow(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
