"""Filter interactions and the word matrix against plain counting, on made-up texts."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from cartflow.llm import audit, matrix

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = [  # made-up texts: (doc_id, text, lang, shard)
    (1, " ".join(f"w{i}" for i in range(250)), "en", 1),
    (2, "a b " * 150, "en", 2),
    (3, "a b " * 150, "de", 3),
    (3, "a b " * 150, "de", 3),
    (4, None, None, 4),
    (5, "", "en", 5),
    (6, "LOUD and $ short\x0bline\u00a0end", "en", 6),
    (7, " \t\n ", "", 7),
    (8, "é" * 70_000 + " " + "x " * 300, "de", None),
    (9, "A" + "b" * 32, "en", 9),
    (10, " ".join(f"W{i % 100}" for i in range(200)), "en", 10),
]
SCHEMA = "doc_id long, text string, lang string, shard int"
LABELS = [(1, 1, 0), (2, 0, 1), (3, 1, 1), (5, None, 1), (99, 1, 1)]


def failed(docs) -> list[tuple[int, str, str]]:
    first: dict[str, int] = {}
    for doc_id, text, *_ in docs:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    out = []
    for doc_id, text, lang, _ in docs:
        text = text or ""
        words = WORDS.findall(text)
        tests = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": re.search(r"[#$%&*|]", text),
            "E": first[text] < doc_id,
        }
        out.append((doc_id, lang or "", "".join(k for k, v in tests.items() if v)))
    return out


def test_failed_filters_match_plain_counting(spark):
    got = audit.failed_filters(spark.createDataFrame(DOCS, SCHEMA))
    assert sorted(map(tuple, got.collect())) == sorted(failed(DOCS))


def test_every_order_matches_playing_it_through(spark):
    got = audit.audit(spark.createDataFrame(DOCS, SCHEMA), spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int"))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()}
    labels = {d: (q, t) for d, q, t in LABELS}
    judged = [(p, f, *labels.get(d, (0, 0))) for d, p, f in failed(DOCS)]
    expected, shares = {}, Counter()
    for part in {j[0] for j in judged}:
        mine = [j for j in judged if j[0] == part]
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, x in enumerate(order, 1):
                gone, left = [j for j in left if x in j[1]], [j for j in left if x not in j[1]]
                failing = sum(x in j[1] for j in mine)
                expected[part, order, step] = (
                    len(left), len(gone), failing - len(gone), sum(j[1] == x for j in mine), sum(j[2] == 1 for j in gone), sum(j[3] == 1 for j in gone),
                )
                shares[part, x] += len(gone)
    assert found == {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_matrix_holds_every_word_count(spark, monkeypatch):
    monkeypatch.setattr(matrix, "SHARD_BYTES", 500)
    docs = spark.createDataFrame(DOCS, SCHEMA).repartition(3)
    found = matrix.term_matrix(docs)
    words = {r.term: r.word for r in found.dictionary.collect()}
    assert sorted(words) == list(range(len(words))) and len(set(words.values())) == len(words)
    got = []
    for shard in found.shards.collect():
        at = 0
        for row, size in zip(shard.rows, shard.sizes):
            got.append((row.doc_id, row.shard, {words[t]: n for t, n in zip(shard.terms[at : at + size], shard.counts[at : at + size])}))
            at += size
    assert found.shards.count() > 3
    assert sorted(got, key=lambda r: r[0]) == sorted(((d, s, dict(Counter(WORDS.findall(t or "")))) for d, t, _, s in DOCS), key=lambda r: r[0])


def test_stored_shards_are_read_one_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(matrix, "SHARD_BYTES", 500)
    found = matrix.term_matrix(spark.createDataFrame(DOCS, SCHEMA).coalesce(1))
    sizes = [spark.read.parquet(f).count() for f in found.shards.inputFiles() if "/counted/" in f]
    assert len(sizes) > 3 and max(sizes) == 1


def test_no_documents_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert audit.audit(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
