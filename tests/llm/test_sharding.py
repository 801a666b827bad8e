"""Balanced shards: even counts, gapless slots, and copies kept together."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from cartflow.llm.sharding import balanced_shards, shard_documents


@pytest.mark.parametrize("hot", [0, 150])
def test_even_counts_and_copies_together(spark, hot):
    rng = random.Random(hot)
    texts = [f"text {i}" for i in range(250)] + [f"copy {i % 40}" for i in range(120)] + ["é hot"] * hot + [None, None, "", ""]
    rng.shuffle(texts)
    rows = [(i * 5 - 100, t, 1) for i, t in enumerate(texts)]
    got = shard_documents(spark.createDataFrame([*rows, rows[0], (None, "x", 1)], "doc_id long, text string, shard int"), 7).collect()
    shards = defaultdict(list)
    want = {i: t or "" for i, t, _ in rows}
    for r in got:
        raw = want.pop(r.doc_id).encode()
        assert (r.size, r.text_crc32) == (len(raw) + 16, zlib.crc32(raw))
        shards[r.shard].append(r.slot)
    assert not want and set(shards) == set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    text = {i: t for i, t, _ in rows}
    homes = defaultdict(set)
    for r in got:
        homes[text[r.doc_id]].add(r.shard)
    split = sum(len(homes[f"copy {i}"]) > 1 for i in range(40))
    assert split <= (8 if hot else 2)


def test_a_text_on_a_third_of_all_rows_fills_few_shards(spark):
    texts = ["hot"] * 1000 + [f"copy {i % 100}" for i in range(300)] + [f"text {i}" for i in range(1700)]
    random.Random(3).shuffle(texts)
    got = shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 20).collect()
    homes = defaultdict(Counter)
    for r in got:
        homes[texts[r.doc_id]][r.shard] += 1
    assert set(Counter(r.shard for r in got).values()) == {150}
    assert len(homes["hot"]) == 7 and all(len(homes[f"copy {i}"]) == 1 for i in range(100)), (homes["hot"], sum(len(h) > 1 for h in homes.values()))


def test_followers_of_many_neighbours_join_most_of_them(spark):
    docs = spark.range(40).toDF("doc_id")
    links = [(i, j) for i in range(20, 24) for j in (0, 1, 2)]
    start = {r.doc_id: r.shard for r in balanced_shards(docs, spark.createDataFrame(links, "doc_id long, neighbour long"), 4, 0).collect()}
    end = {r.doc_id: r.shard for r in balanced_shards(docs, spark.createDataFrame(links, "doc_id long, neighbour long"), 4).collect()}
    most = Counter(start[j] for j in (0, 1, 2)).most_common()
    best = min(s for s, n in most if n == most[0][1])
    assert all(end[i] == best for i in range(20, 24)) and set(Counter(end.values()).values()) == {10}


def test_no_documents(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string"), 3).collect() == []
