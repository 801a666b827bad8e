"""What conversations share from their first turn on, as a tree of common beginnings.

Every different sequence of first turns is a node; a conversation belongs to all nodes on its
path. Training on a tree needs each node's turn only once, which ``saved_tokens`` adds up.

1. A turn becomes a digest and a length, and a conversation the string of its digests. Sorted by
   these strings, conversations with a common beginning stand together.
2. Sorted conversations are cut into shards. Each shard's tree is a sequence of balanced
   parentheses. Finding the one that closes a node delimits its subtree; counting there the
   pairs ``()`` gives its leaves, and running totals give sums over the subtree.
3. Only nodes on the way to a shard's first or last conversation, its spines, can go on in other
   shards. Their parts are merged; all other nodes are finished in their shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cartflow.llm.parentheses import Parentheses
from cartflow.session import new_work_dir

DIGEST = 16  # bytes for each turn
SHARD_TURNS = 1_000_000
#: Which of a shard's spines a node is on: both, or that of its first or last conversation.
BOTH, FIRST, LAST = 0, 1, 2

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: Spine rows also have a ``node``, its ``parent``, the last turn's ``size``, and the ids of the
#: conversations that end there, as text, with the first of them.
ROW = f"{NODE}, shard long, parent binary, node binary, spine int, size long, ends string, first_end long"
COLUMNS = [c.split()[0] for c in NODE.split(", ")]


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, sizes): each conversation's turn digests end to end, and their lengths."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("digest"), F.length(text).alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["turn"].dataType)))
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.size").alias("sizes"))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common from the start."""
    if a == b:
        return len(a) // DIGEST
    n = 0
    while a[n : n + DIGEST] == b[n : n + DIGEST]:
        n += DIGEST
    return n // DIGEST


def spine_names(path: bytes) -> list[bytes]:
    """A name for each node on a path, from the root on."""
    names = [xxh3_128_digest(b"")]
    for i in range(0, len(path), DIGEST):
        names.append(xxh3_128_digest(names[-1] + path[i : i + DIGEST]))
    return names


def shard_tree(ids: np.ndarray, routes: list[bytes], sizes: list[np.ndarray], shard: int) -> pa.RecordBatch:
    """The nodes of sorted conversations, as rows of ROW.

    Values of spine nodes leave out what merging will add: they count neither themselves nor
    other spine nodes among leaves, savings and children.
    """
    depth = np.array([len(r) // DIGEST for r in routes])
    common = np.array([0, *(shared_turns(a, b) for a, b in zip(routes, routes[1:]))])
    new = depth - common
    new[0] += 1  # the root
    closed = np.append(depth[:-1] - common[1:], depth[-1] + 1)
    tree = Parentheses(np.repeat(np.tile([True, False], len(ids)), np.column_stack([new, closed]).ravel()))
    place = np.flatnonzero(tree.opens)
    close = tree.find_close(place)
    count = len(place)
    level = tree.excess[place] - 1

    # Nodes are numbered as they open. The conversation that opens a node is the first in it.
    opener = np.repeat(np.arange(len(ids)), new)
    after = np.cumsum(tree.opens)[close]  # the first node that isn't in the subtree any more
    node_of = np.cumsum(new) - 1  # where each conversation ends
    ended = np.bincount(node_of, minlength=count)
    totals = np.concatenate([[0], np.cumsum(ended)])
    members = totals[after] - totals[:count]
    lowest = np.minimum.reduceat(np.append(ids, ids[-1]), np.column_stack([opener, opener + members]).ravel())[::2]

    last_size = np.fromiter((sizes[c][d - 1] if d else 0 for c, d in zip(opener.tolist(), level.tolist())), np.int64, count)
    parent, way = np.full(count, -1), [0] * (int(depth.max()) + 2)
    for node, d in enumerate(level.tolist()):
        way[d] = node
        if d:
            parent[node] = way[d - 1]

    # Both spines, by node. The last conversation's path is what is still open at the end.
    spine = np.full(count, -1)
    first, last = np.arange(depth[0] + 1), np.array(way[: depth[-1] + 1])
    spine[first], spine[last] = FIRST, LAST
    spine[np.intersect1d(first, last)] = BOTH
    inner = spine < 0

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(np.where(inner, values, 0))])
        return sums[after] - sums[:count]

    children = np.bincount(parent[inner & (parent >= 0)], minlength=count)
    leaves = below(close == place + 1)
    saved = below((members - 1) * last_size)

    ends: list[str] = [""] * count
    text = list(map(str, ids.tolist()))
    starts = np.searchsorted(node_of, np.arange(count))
    for node in np.flatnonzero(ended).tolist():
        ends[node] = ",".join(text[starts[node] : starts[node] + ended[node]])
    first_end = np.where(ended > 0, ids[np.minimum(starts, len(ids) - 1)], 0)

    names: list[bytes | None] = [None] * count
    for nodes, route in ((first, routes[0]), (last, routes[-1])):
        for node, name in zip(nodes.tolist(), spine_names(route)):
            names[node] = name
    on_spine, below_spine = ~inner, (parent >= 0) & ~inner[parent]
    columns = [
        pa.array(lowest),
        pa.array(level),
        pa.array(lowest[parent], mask=(parent < 0) | below_spine),
        pa.array(members),
        pa.array(children),
        pa.array(leaves),
        pa.array(saved),
        pa.array([None if s else hashlib.sha256(e.encode()).hexdigest() for e, s in zip(ends, on_spine.tolist())], pa.string()),
        pa.array(np.full(count, shard)),
        pa.array([names[p] if b else None for p, b in zip(parent.tolist(), below_spine.tolist())], pa.binary()),
        pa.array(names, pa.binary()),
        pa.array(spine.astype(np.int32), mask=inner),
        pa.array(last_size),
        pa.array([e if s and e else None for e, s in zip(ends, on_spine.tolist())], pa.string()),
        pa.array(first_end),
    ]
    return pa.record_batch(columns, [c.split()[0] for c in ROW.split(", ")])


def shard_trees(sorted_paths: DataFrame, shard_turns: int) -> DataFrame:
    """All shards' nodes, as rows of ROW. A shard holds about ``shard_turns`` turns."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        ids, routes, sizes, turns = [], [], [], 0
        for batch in batches:
            lists = batch.column("sizes")
            values, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
            for conv_id, route, found in zip(batch.column("conv_id").to_pylist(), batch.column("path").to_pylist(), np.split(values, ends[:-1])):
                ids.append(conv_id)
                routes.append(route)
                sizes.append(found)
                turns += len(found) + 1
                if turns >= shard_turns:
                    yield shard_tree(np.array(ids), routes, sizes, shard)
                    ids, routes, sizes, turns, shard = [], [], [], 0, shard + 1
        if ids:
            yield shard_tree(np.array(ids), routes, sizes, shard)

    return sorted_paths.mapInArrow(run, ROW)


def end_hashes(spines: DataFrame) -> DataFrame:
    """(node, ends_sha256) of spine nodes where conversations end.

    A hash must read its ids in order, so one task has to see all of a node's; it gets them as
    ready text, piece by piece, and never holds more than a batch.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for name, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
                if name == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = name, hashlib.sha256()
                state.update(ends.encode())
            yield pa.record_batch([pa.array([x[i] for x in done], t) for i, t in enumerate((pa.binary(), pa.string()))], ["node", "ends_sha256"])
        if node is not None:
            yield pa.record_batch([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    pieces = spines.where("ends is not null").select("node", "first_end", "ends")
    return pieces.repartition("node").sortWithinPartitions("node", "first_end").mapInArrow(run, "node binary, ends_sha256 string")


def merged_spines(spines: DataFrame) -> DataFrame:
    """Spine nodes with the values of all shards together: NODE and ``node``."""
    whole = spines.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.first("parent", ignorenulls=True).alias("parent"),
        F.sum("n_convs").alias("n_convs"),
        F.sum("n_children").alias("inner_children"),
        F.first("size").alias("size"),
        F.min("shard").alias("owner"),
    )
    children = whole.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("spine_children"))
    whole = whole.join(children, "node", "left").withColumn("n_children", F.col("inner_children") + F.coalesce("spine_children", F.lit(0)))

    # What a spine node adds itself counts once, in the first shard that has it, for all nodes above.
    own = whole.select("node", "owner", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("size")).alias("own"))
    parts = spines.select("shard", "node", "spine", "depth", "n_leaves", "saved_tokens").join(own, "node")
    shared = F.col("spine") == BOTH
    branch = Window.partitionBy("shard", "spine").orderBy(F.desc("depth"))
    both = Window.partitionBy("shard").orderBy(shared, F.desc("depth"), "spine").rowsBetween(Window.unboundedPreceding, 0)

    def with_own(below: str, adds: str):
        mine = F.when(F.col("owner") == F.col("shard"), F.col(adds)).otherwise(0)
        return (F.col(below) + F.when(shared, F.sum(mine).over(both)).otherwise(F.sum(mine).over(branch))).alias(below)

    totals = parts.select("node", with_own("n_leaves", "leaf"), with_own("saved_tokens", "own")).groupBy("node")
    totals = totals.agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    parents = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = whole.join(totals, "node").join(end_hashes(spines), "node", "left").join(parents, "parent", "left")
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).select("node", *COLUMNS)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each node of the tree of ``turns`` (conv_id, turn, role, text).

    ``conv_id`` is the smallest conversation in the node, ``depth`` its number of turns,
    ``parent_conv_id`` the smallest conversation in its parent (null at the root), ``n_convs`` the
    number of conversations in it and ``n_children`` of nodes right below. ``n_leaves`` counts nodes
    without children in the subtree, itself included; ``saved_tokens`` sums there the characters of
    last turns times the conversations that needn't repeat them. ``ends_sha256`` is the hash of the
    comma-joined ids of conversations that end here.

    Turns go by ``turn``, nulls first; equal numbers have a fixed order, and repeated rows are
    repeated turns. A null role or text is empty. ``conversations`` may name further conv_ids, which
    have no turns and belong to the root alone. Rows without a conv_id are left out, no
    conversations give no rows, and other columns aren't read. A conversation's digests (not its
    texts) lie in one row.
    """
    spark, folder = turns.sparkSession, new_work_dir(turns.sparkSession, "prefix-trie")
    paths(turns, conversations).write.parquet(f"{folder}/paths")
    routes = spark.read.parquet(f"{folder}/paths")
    # By conv_id too, so that a path many conversations share is cut like any other.
    ordered = routes.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    shard_trees(ordered, shard_turns).write.parquet(f"{folder}/nodes")
    nodes = spark.read.schema(ROW).parquet(f"{folder}/nodes")
    spines = nodes.where("spine is not null")
    merged_spines(spines).write.parquet(f"{folder}/spines")
    merged = spark.read.schema(f"node binary, {NODE}").parquet(f"{folder}/spines")

    finished = nodes.where("spine is null")
    # The root may be the parent of most nodes; with the shard, no key has more than one shard's.
    parents = spines.select("shard", "node").join(merged.select("node", "conv_id"), "node")
    parents = parents.select("shard", F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    finished = finished.join(parents, ["shard", "parent"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "found"))
    return finished.select(*COLUMNS).union(merged.select(*COLUMNS))
