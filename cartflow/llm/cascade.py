"""Exact set membership by cascades of Bloom filters.

A Bloom filter knows all its keys but takes some others for them. When every key that will
ever be asked is known beforehand, those false positives can be listed too: the second filter
encodes them, the third the keys of the first that the second takes for false positives, and
so on until nobody is mistaken. A key that passes an odd number of filters is listed. The
whole costs a few bits for each listed key and needs no join where it is asked.

Keys are numbers of 128 bits, as two columns ``low`` and ``high``. They are dealt into buckets,
each with cascades of its own, so that one task builds each of them from a bounded share.
"""

from __future__ import annotations

from collections.abc import Iterable
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

BUCKET_KEYS = 1_000_000
LATER_RATE = 0.5
MOST_LEVELS = 200
STRIDE = 0x9E3779B97F4A7C15

Level = tuple[int, np.ndarray]  # how many hash functions, and the filter's bits, packed


def hashed(keys: Iterable[str]) -> np.ndarray:
    """One row (low, high) of unsigned 64-bit numbers for each key."""
    return np.frombuffer(b"".join(xxh3_128_digest(k.encode()) for k in keys), np.uint64).reshape(-1, 2)


def places(keys: np.ndarray, level: int, hashes: int, bits: int) -> np.ndarray:
    """The bits that stand for each key on one level."""
    start = (keys[:, 0] ^ (keys[:, 1] >> np.uint64(29))) + np.uint64(level + 1) * (keys[:, 1] | np.uint64(1))
    start = (start ^ (start >> np.uint64(31))) * np.uint64(STRIDE)
    step = (start ^ (keys[:, 1] << np.uint64(7))) | np.uint64(1)
    found = start[:, None] + np.arange(hashes, dtype=np.uint64) * step[:, None]
    return ((found ^ (found >> np.uint64(32))) % np.uint64(bits)).astype(np.int64)


def passes(keys: np.ndarray, number: int, level: Level) -> np.ndarray:
    hashes, packed = level
    at = places(keys, number, hashes, 8 * len(packed))
    return ((packed[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(axis=1)


def build(listed: np.ndarray, others: np.ndarray) -> list[Level]:
    """Filters that tell ``listed`` keys from ``others``."""
    levels: list[Level] = []
    inside, outside = listed, others
    # The first filter faces all other keys and is the more exact, the more they outnumber it.
    rate = min(LATER_RATE, max(len(listed), 1) / max(len(others), 1))
    while len(inside):
        if len(levels) == MOST_LEVELS:
            raise ValueError("two different keys have the same hash")
        hashes = max(1, round(log2(1 / rate)))
        bits = np.zeros(8 * max(1, ceil(len(inside) * log(1 / rate) / log(2) ** 2 / 8)), bool)
        bits[places(inside, len(levels), hashes, len(bits))] = True
        levels.append((hashes, np.packbits(bits, bitorder="little")))
        mistaken = outside[passes(outside, len(levels) - 1, levels[-1])]
        inside, outside, rate = mistaken, inside, LATER_RATE
    return levels


def contains(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """Whether each key is listed; right for all keys the cascade was built with."""
    listed, asked = np.zeros(len(keys), bool), np.arange(len(keys))
    for number, level in enumerate(levels):
        asked = asked[passes(keys[asked], number, level)]
        listed[asked] = number % 2 == 0
    return listed


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (keys[:, 1] % np.uint64(buckets)).astype(np.int64)


def cascades(universe: DataFrame, lists: DataFrame, buckets: int) -> DataFrame:
    """(list, bucket, hashes, filters): a cascade for each list and bucket with listed keys.

    ``universe`` holds every key (low, high) that will be asked, ``lists`` the keys of each
    ``list``; both may repeat rows. A listed key that nobody will ask takes no space.
    """

    def encode(group: pa.Table) -> pa.Table:
        keys = np.column_stack([group.column(c).to_numpy().view(np.uint64) for c in ("low", "high")])
        members = group.column("lists").combine_chunks()
        owner = np.repeat(np.arange(len(keys)), members.value_lengths().to_numpy(zero_copy_only=False))
        names = np.array(members.flatten().to_pylist(), object)
        rows = []
        for name in sorted(set(names)):
            listed = np.zeros(len(keys), bool)
            listed[owner[names == name]] = True
            levels = build(keys[listed], keys[~listed])
            rows.append((name, group.column("bucket")[0].as_py(), [h for h, _ in levels], [b.tobytes() for _, b in levels]))
        kinds = (pa.string(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.binary()))
        columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 4, kinds)]
        return pa.table(columns, names=["list", "bucket", "hashes", "filters"])

    asked = universe.select("low", "high", F.lit(None).cast("string").alias("list"), F.lit(True).alias("asked"))
    known = lists.select("low", "high", "list", F.lit(False).alias("asked"))
    keys = asked.union(known).groupBy("low", "high").agg(F.collect_set("list").alias("lists"), F.bool_or("asked").alias("asked")).where("asked")
    # The remainder of an unsigned division, as in bucket_of.
    bucket = F.pmod(F.pmod(F.shiftrightunsigned("high", 1), F.lit(buckets)) * 2 + F.col("high").bitwiseAND(F.lit(1)), F.lit(buckets))
    rows = keys.select("low", "high", "lists", bucket.cast("long").alias("bucket"))
    return rows.groupBy("bucket").applyInArrow(encode, "list string, bucket long, hashes array<int>, filters array<binary>")
