"""Near-duplicate vectors by Euclidean p-stable hashing, checked by exact cosine.

Vectors are normalised, projected on random Gaussian directions, shifted and cut into steps
of a fixed width. Two vectors a small distance apart mostly fall into the same steps; each
table asks for equal steps on several directions, and several tables make up for pairs that
one table separates. Pairs that meet are compared by cosine in double precision, so no pair
below the threshold is linked.

With the settings below, a pair at cosine 0.95 meets in at least one table with probability
0.99, closer pairs more often; unrelated vectors meet in one table in a few of 10,000 cases.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.common import blocked, components, finite_vector, local_roots, slices, stored

THRESHOLD = 0.95
TABLES = 16
DIRECTIONS = 10
STEP = 2.1
SEED = 11
BLOCK_ROWS = 1024


def unit(vectors: list[np.ndarray]) -> np.ndarray:
    """Vectors as rows of length 1, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def as_rows(column: pa.Array) -> list[np.ndarray]:
    """A column of number lists as one array for each row."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.split(values, np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))[:-1])


def bucket_keys(units: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for each vector and table."""
    rng = np.random.default_rng(SEED)
    shifts, mix = rng.uniform(0, STEP, TABLES * DIRECTIONS), rng.integers(1, 2**62, DIRECTIONS) * 2 + 1
    directions = rng.standard_normal((units.shape[1], TABLES * DIRECTIONS))
    steps = np.floor((units @ directions + shifts) / STEP).astype(np.int64)
    return (steps.reshape(-1, TABLES, DIRECTIONS) * mix).sum(axis=2)


def near_links(distinct: DataFrame, threshold: float) -> DataFrame:
    """(node, root, links): for members of a bucket that link to others there, one of the nodes
    they are connected to and how many vectors they link to.

    A pair that meets in several tables counts only in the first, so counts add up.
    """

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2048):
            keys = bucket_keys(unit(as_rows(batch.column("vector"))))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, TABLES, np.int32)), pa.array(keys.ravel()))
            yield pa.record_batch([*batch.columns, lists], [*batch.schema.names, "keys"])

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            found = []
            for table, low, high, members in zip(*(batch.column(i) for i in range(4))):
                table, low, high, rows = table.as_py(), low.as_py(), high.as_py(), members.values
                units = unit(as_rows(rows.field("vector")))
                node, copies, part = (rows.field(x).to_numpy() for x in ("node", "copies", "part"))
                keys = np.array(as_keys(rows.field("keys")))
                left, right = np.nonzero(np.triu(units @ units.T >= threshold, 1))
                new = ~(keys[left, :table] == keys[right, :table]).any(axis=1)
                if low != high:
                    new &= part[left] != part[right]
                left, right = left[new], right[new]
                if len(left):
                    links = np.bincount(left, copies[right], len(node)) + np.bincount(right, copies[left], len(node))
                    some = np.flatnonzero(links)
                    found.append((node[some], node[local_roots(len(node), left, right)[some]], links[some].astype(np.int64)))
            columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64)] * 3
            yield pa.record_batch([pa.array(c) for c in columns], ["node", "root", "links"])

    kept = "node long, copies long, vector array<double>"
    keyed = distinct.mapInArrow(hashed, f"{kept}, keys array<long>").select("*", F.posexplode("keys").alias("table", "key"))
    blocks = blocked(keyed, ["table", "key"], "node", BLOCK_ROWS)
    members = F.collect_list(F.struct("node", "copies", "part", "vector", "keys")).alias("members")
    grouped = blocks.groupBy("table", "key", "low", "high").agg(members)
    return grouped.select("table", "low", "high", "members").mapInArrow(compared, "node long, root long, links long")


def as_keys(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def near_duplicates(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(vec_id, n_links, component_id) of every row of (vec_id, embedding).

    ``n_links`` counts the other rows linked directly, copies included; ``component_id`` is
    the smallest vec_id reachable through links. Vectors that are null, empty, all zero or
    hold null or non-finite numbers link with nothing. Vectors of different lengths compare
    as if the shorter one ended in zeros. Rows without a vec_id are left out; an empty table
    gives an empty result; other columns are not read.
    """
    ids = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = finite_vector("vector") & F.exists("vector", lambda x: x != 0)
    rows = ids.withColumn("vector", F.when(usable, F.col("vector")))
    distinct = rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    distinct = stored(distinct.select("node", "copies", "vector"))
    links = stored(near_links(distinct, threshold))
    roots = components(links, "node", "root")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = distinct.join(counts, "node", "left").join(roots, "node", "left")
    found = found.select(
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    return rows.join(found, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
