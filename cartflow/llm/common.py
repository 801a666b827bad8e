"""Helpers the text and vector operators share: stored intermediates, numbering, components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.session import checkpoint_root

NUMBERING_BUCKETS = 1024
BATCH_ROWS = 256
HUBS = 500


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read from there, so
    later steps neither recompute it nor depend on one executor's disk."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def slices(batches: Iterable[pa.RecordBatch], rows: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that very long texts don't add up."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def by_bytes(batches: Iterable[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of ``column``, or one longer text alone."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64) + 16) // limit
        cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def utf8(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; a null text is empty."""
    return [b"" if x is None else x for x in column.cast(pa.binary()).to_pylist()]


def numbered(df: DataFrame, groups: list[str], order: str, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps inside each combination of ``groups``.

    Rows are counted per hash bucket of ``order`` first, and only the rows of one bucket are
    ranked together, so a group may hold any share of all rows. ``df`` is read twice.
    """
    bucket = f"{name}_bucket"
    rows = df.withColumn(bucket, F.pmod(F.xxhash64(order), F.lit(NUMBERING_BUCKETS)).cast("int"))
    before = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(*groups, bucket)
        .agg(F.count(F.lit(1)).alias(f"{name}_n"))
        .select(*groups, bucket, F.coalesce(F.sum(f"{name}_n").over(before), F.lit(0)).alias(f"{name}_start"))
    )
    place = F.row_number().over(Window.partitionBy(*groups, bucket).orderBy(order)) - 1
    return (
        rows.withColumn(name, place)
        .join(starts, [*groups, bucket])
        .withColumn(name, (F.col(name) + F.col(f"{name}_start")).cast("long"))
        .drop(bucket, f"{name}_start")
    )


def blocked(rows: DataFrame, keys: list[str], member: str, limit: int) -> DataFrame:
    """Rows that share ``keys`` with another row, dealt into comparable blocks.

    A key with more than ``limit`` rows is cut into parts by a hash of ``member``, and every
    two parts meet in one block; so all pairs of the key can be compared while no block
    holds many more than ``2 * limit`` rows. Adds ``part``, ``low`` and ``high``: rows of one
    block agree in ``keys``, ``low`` and ``high``.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("key_rows")).where("key_rows > 1")
    parts = F.ceil(F.col("key_rows") / limit).cast("int")
    return (
        rows.join(sizes, keys)
        .withColumn("part", F.pmod(F.xxhash64(member), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
        .drop("key_rows", "other")
    )


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For items 0 to n-1 linked by (left, right): the smallest item each one is connected to."""
    root = np.arange(n)
    while len(left):
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if (root == before).all():
            break
    return root


def beside_least(pairs: DataFrame, rows: int) -> DataFrame:
    """``pairs`` (u, v) with ``m``, the smallest v of their u.

    A u with over ``1 / HUBS`` of about ``rows`` pairs gets its m by broadcast, so its pairs stay
    spread over all tasks; few can be that large.
    """
    least = pairs.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
    hub = F.col("n") * HUBS > rows
    marked = pairs.join(F.broadcast(least.where(hub).select("u", F.col("m").alias("hub_m"))), "u", "left")
    others = marked.where("hub_m is null").join(least.where(~hub).select("u", "m"), "u")
    return marked.where("hub_m is not null").select("u", "v", F.col("hub_m").alias("m")).union(others.select("u", "v", "m"))


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Connected components of an edge table as (node, component), component being the
    smallest node; a component's smallest node has no row of its own.

    Each pass lets every node tell its larger neighbours, then its smaller ones, about the
    smallest node it knows. The passes needed grow with the logarithm of the longest chain.
    """

    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first())

    high, low = F.greatest(a, b), F.least(a, b)
    now = stored(edges.where(F.col(a) != F.col(b)).select(high.alias("node"), low.alias("component")).distinct())
    seen = mark(now)
    while seen[0]:
        both = now.union(now.select("component", "node")).toDF("u", "v")
        told = beside_least(both, 2 * seen[0]).where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
        told = beside_least(stored(told.distinct()), seen[0])
        passed_on = told.where("v != m").select("v", "m")
        now = stored(told.select("u", "m").union(passed_on).toDF("node", "component").distinct())
        found = mark(now)
        if found == seen:
            break
        seen = found
    return now


def finite_vector(vector: str) -> Column:
    """True for a vector that is not null and holds only finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & ~bad, F.lit(False))


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
