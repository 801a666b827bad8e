"""Near-duplicate texts by SimHash fingerprints compared bit plane by bit plane.

A text's fingerprint has a bit set where over half of the hashes of its word shingles have
it set. Two texts are linked if their fingerprints differ in few bits. Candidates come from
exact matches on half of the fingerprint: cut into ``radius + 3`` blocks, two fingerprints
within the radius always agree on some 3 whole blocks, so every link is found.

Inside a group of candidates, plane b is one long integer that holds bit b of all
fingerprints. Shifting a plane by s and comparing it with itself yields bit b of all pairs s
places apart at once; carry-save counters add the planes up, and a comparison stops as soon
as every pair has left the radius.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cartflow.llm.common import blocked, components, local_roots, slices, stored, utf8

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
SHARED_BLOCKS = 3
BLOCK_ROWS = 1024


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's lower-cased word shingles, as an unsigned 64-bit number.

    A text of fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 4096):
        bits = np.unpackbits(hashes[start : start + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every document; the fingerprint is a signed 64-bit column."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(x, shingle) for x in utf8(batch.column(1))], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    ids = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return ids.mapInArrow(run, "doc_id long, fingerprint long")


def block_masks(radius: int) -> list[int]:
    """Bit masks, as signed numbers, of every choice of blocks two near fingerprints can share."""
    count = radius + SHARED_BLOCKS
    cuts = [64 * i // count for i in range(count + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [reduce(int.__or__, chosen) for chosen in combinations(blocks, SHARED_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_pairs(values: np.ndarray, group: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j), i < j, of all values of one group that differ in ``radius`` bits or fewer.

    ``group`` is sorted, so the members of a group stand together.
    """
    n = len(values)
    bits = np.unpackbits(values.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = [int.from_bytes(np.packbits(bits[:, b], bitorder="little").tobytes(), "little") for b in range(64)]
    beside = int.from_bytes(np.packbits(group[1:] == group[:-1], bitorder="little").tobytes(), "little")
    width = (radius + 1).bit_length()
    left, right, shift, open_pairs = [], [], 1, beside
    while open_pairs:
        # Counters start so that the highest one overflows at radius + 1.
        start = (1 << width) - (radius + 1)
        counters = [open_pairs if start >> i & 1 else 0 for i in range(width)]
        alive = open_pairs
        for plane in planes:
            carry = (plane ^ (plane >> shift)) & alive
            for i in range(width):
                counters[i], carry = counters[i] ^ carry, counters[i] & carry
            alive &= ~carry
            if not alive:
                break
        if alive:
            near = np.flatnonzero(np.unpackbits(np.frombuffer(alive.to_bytes(n // 8 + 1, "little"), np.uint8), bitorder="little"))
            left.append(near)
            right.append(near + shift)
        open_pairs &= beside >> shift
        shift += 1
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def link_fingerprints(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Edges (a, b) that connect the same nodes as all links between fingerprints would.

    ``distinct`` has a ``node`` number for each different ``fingerprint``. Each group of
    candidates returns at most one edge for each member.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 512):
            lists = batch.column(0)
            group = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            members = lists.flatten()
            values = members.field("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            nodes = members.field("node").to_numpy(zero_copy_only=False)
            order = np.lexsort((nodes, group))
            left, right = near_pairs(values[order], group[order], radius)
            root = local_roots(len(nodes), left, right)
            moved = np.flatnonzero(root != np.arange(len(root)))
            yield pa.record_batch([pa.array(nodes[order][moved]), pa.array(nodes[order][root[moved]])], ["a", "b"])

    masks = F.array(*(F.lit(m) for m in block_masks(radius)))
    keyed = distinct.select("fingerprint", "node", F.posexplode(masks).alias("choice", "mask"))
    keyed = keyed.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask"))).drop("mask")
    blocks = blocked(keyed, ["choice", "key"], "fingerprint", BLOCK_ROWS)
    grouped = blocks.groupBy("choice", "key", "low", "high").agg(F.collect_list(F.struct("fingerprint", "node")).alias("members"))
    return grouped.select("members").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``component_id`` is the smallest doc_id reachable through links. Null and empty texts
    have fingerprint 0 and are linked like others. A repeated row gets the same result each
    time; rows without a doc_id are left out, an empty table gives an empty result, and other
    columns of ``docs`` are not read.
    """
    prints = stored(fingerprints(docs, shingle).where("doc_id is not null"))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    roots = components(link_fingerprints(distinct, radius))
    labels = distinct.join(roots, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")
