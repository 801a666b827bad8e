"""Balanced sharding of linked documents by label propagation, in DataFrame functions only.

Documents start evenly dealt. Those that others follow aim at a shard with room for all their
followers, their own one if it can be, and followers take over that aim. In every pass a document asks to move to the shard that holds
most of its neighbours or that they aim at. For each pair of shards as many moves are granted one way as the
other; where more want to come than to go, documents without neighbours make room. So every
pass keeps each shard's count, while fewer links are cut.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.llm.common import numbered, stored

PASSES = 4


def copy_links(docs: DataFrame, group: str, most: int) -> DataFrame:
    """(doc_id, neighbour): each document of a group of equals linked to the group's first one.

    A group of more than ``most`` documents can't share a shard; it is cut into parts of
    about equal size with a first document each.
    """
    sizes = docs.groupBy(group).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    part = F.pmod("copy", F.ceil(F.col("copies") / most)).alias("part")
    copies = numbered(docs.join(sizes, group).select("doc_id", group, "copies"), [group], "doc_id", "copy").select("doc_id", group, part)
    first = copies.groupBy(group, "part").agg(F.min("doc_id").alias("neighbour"))
    return copies.join(first, [group, "part"]).where("doc_id != neighbour").select("doc_id", "neighbour")


def aim_plan(groups: dict[tuple[int, int], int], room: dict[int, int]) -> list[tuple[int, int, int, int]]:
    """Steps (shard, size, first, goal): the groups of this size in this shard, numbered from
    ``first`` up to the next step's, aim at ``goal``.

    ``groups`` counts them by (shard, size). The largest choose first. A group stays if its shard
    has room for it, and else goes where most room is left.
    """
    room, plan = dict(room), []
    by_size = defaultdict(list)
    for (shard, size), n in sorted(groups.items()):
        by_size[size].append((shard, n))
    for size in sorted(by_size, reverse=True):
        moving = []
        for shard, n in by_size[size]:
            stay = min(n, max(0, room[shard] // size))
            room[shard] -= stay * size
            plan += [(shard, size, 0, shard)] if stay else []
            moving.append((shard, stay, n))
        for shard, first, n in moving:
            while first < n:
                goal = max(room, key=room.__getitem__)
                taken = min(n - first, max(1, room[goal] // size))
                room[goal] -= taken * size
                plan.append((shard, size, first, goal))
                first += taken
    return plan


def aims(now: DataFrame, links: DataFrame) -> DataFrame:
    """(doc_id, goal) of every document that others follow and that follows none itself."""
    leaders = links.groupBy(F.col("neighbour").alias("doc_id")).agg((F.count(F.lit(1)) + 1).alias("size"))
    leaders = stored(leaders.join(links, "doc_id", "left_anti").join(now, "doc_id"))
    groups = {(r.shard, r.size): r.n for r in leaders.groupBy("shard", "size").agg(F.count(F.lit(1)).alias("n")).collect()}
    room = {r.shard: r.n for r in now.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = now.sparkSession.createDataFrame(aim_plan(groups, room), "shard int, size long, first long, goal int")
    steps = plan.groupBy("shard", "size").agg(F.array_sort(F.collect_list(F.struct("first", "goal"))).alias("steps"))
    turns = numbered(leaders, ["shard", "size"], "doc_id", "turn").join(steps, ["shard", "size"])
    reached = F.filter("steps", lambda s: s["first"] <= F.col("turn"))
    return turns.select("doc_id", F.element_at(reached, -1)["goal"].alias("goal"))


def balanced_shards(docs: DataFrame, links: DataFrame, shards: int, passes: int = PASSES) -> DataFrame:
    """(doc_id, shard): shards from 0 on whose numbers of documents differ by one at most.

    ``links`` has (doc_id, neighbour); a document follows the neighbours listed for it, and one
    that only others list moves if its shard has no room for them. Doc_ids are distinct and not null.
    """
    links = stored(links)
    placed = numbered(docs.select("doc_id"), [], "doc_id", "place")
    now = stored(placed.select("doc_id", F.pmod("place", F.lit(shards)).cast("int").alias("shard")))
    busy = links.select("doc_id").union(links.select("neighbour")).distinct()
    led = stored(aims(now, links))
    for _ in range(passes):
        labels = now.join(led, "doc_id", "left").select(F.col("doc_id").alias("neighbour"), F.coalesce("goal", "shard").alias("goal"))
        votes = links.join(labels, "neighbour").groupBy("doc_id", "goal").count()
        goals = votes.groupBy("doc_id").agg(F.max(F.struct("count", (-F.col("goal")).alias("goal"))).alias("best"))
        goals = goals.select("doc_id", (-F.col("best.goal")).alias("goal")).union(led)
        asked = stored(now.join(goals, "doc_id").where("shard != goal"))
        flows = asked.groupBy("shard", "goal").agg(F.count(F.lit(1)).alias("wanted"))
        if not flows.head(1):
            break
        # At most shards x shards rows from here on.
        back = flows.select(F.col("goal").alias("shard"), F.col("shard").alias("goal"), F.col("wanted").alias("returned"))
        free = stored(numbered(now.join(busy, "doc_id", "left_anti"), ["shard"], "doc_id", "place"))
        room = free.groupBy(F.col("shard").alias("goal")).agg(F.count(F.lit(1)).alias("room"))
        lacking = F.greatest(F.col("wanted") - F.coalesce("returned", F.lit(0)), F.lit(0))
        before = Window.partitionBy("goal").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
        grants = (
            flows.join(back, ["shard", "goal"], "left")
            .join(room, "goal", "left")
            .withColumn("lacking", lacking)
            .withColumn("first", F.coalesce(F.sum("lacking").over(before), F.lit(0)))
            .withColumn("extra", F.greatest(F.least("lacking", F.coalesce("room", F.lit(0)) - F.col("first")), F.lit(0)))
            .select("shard", "goal", "first", "extra", (F.col("wanted") - F.col("lacking") + F.col("extra")).alias("granted"))
        )
        grants = stored(grants)
        come = numbered(asked, ["shard", "goal"], "doc_id", "turn").join(grants, ["shard", "goal"]).where("turn < granted").select("doc_id", "goal")
        places = grants.where("extra > 0").select(
            F.col("goal").alias("shard"), F.col("shard").alias("goal"), F.explode(F.sequence(F.col("first"), F.col("first") + F.col("extra") - 1)).alias("place")
        )
        leave = free.join(places, ["shard", "place"]).select("doc_id", "goal")
        moved = come.union(leave)
        now = stored(now.join(moved, "doc_id", "left").select("doc_id", F.coalesce("goal", "shard").alias("shard")))
    return now


def shard_documents(docs: DataFrame, shards: int, passes: int = PASSES) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every document, copies of a text together.

    Shards hold equally many documents, give or take one, so a group of copies larger than a
    shard is spread over as few as the balance allows. ``size`` is the text's UTF-8 length
    plus 16, ``slot`` the place in the shard. A null text counts as empty and is linked with
    nothing. Rows without a doc_id are left out, and repeated rows count once; an empty table
    gives an empty result; other columns are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.unhex(F.md5(text))).alias("text_key"),
    )
    rows = stored(rows.dropDuplicates(["doc_id"]))
    most = max(1, rows.count() // shards)
    links = copy_links(rows.where("text_key is not null"), "text_key", most)
    placed = numbered(balanced_shards(rows, links, shards, passes), ["shard"], "doc_id", "slot")
    return rows.drop("text_key").join(placed, "doc_id")
