"""Removal of repeated word sequences against a search of all windows."""

import random
import re

from cartflow.llm import substring


def plain(docs):
    """doc_id -> (number of words, kept words), by looking up every window."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in docs.items()}
    first = {}
    for i in sorted(words):
        for s in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][s : s + 13]), i)
    out = {}
    for i, w in words.items():
        gone = {s + k for s in range(len(w) - 12) if first[tuple(w[s : s + 13])] < i for k in range(13)}
        out[i] = (len(w), [x for k, x in enumerate(w) if k not in gone])
    return out


def made_documents():
    rng = random.Random(7)
    fresh = lambda n: [rng.choice("abcdefgh") + str(rng.randint(0, 30)) for _ in range(n)]
    shared = [fresh(n) for n in (12, 13, 14, 40, 200)]
    docs = {}
    for i in range(150):
        parts = [fresh(rng.randint(0, 30)) for _ in range(3)] + rng.sample(shared, rng.randint(0, 3))
        rng.shuffle(parts)
        docs[i * 2] = rng.choice([" ", "\n", " \t"]).join(x for p in parts for x in p)
    docs |= {1: docs[10], 3: None, 5: "", 7: "same " * 3000, 9: "same " * 20, 11: " ".join(shared[4][50:70]), 13: "É\x85ß " * 13, 15: "É\x85ß " * 14}
    return docs


def test_equals_a_search_of_all_windows(spark, monkeypatch):
    docs = made_documents()
    table = spark.createDataFrame([(i, t, "x", i) for i, t in docs.items()], "doc_id long, text string, runs string, n_words long").repartition(4)
    want = plain(docs)
    for batch_rows, longest_run in ((1000, 1 << 22), (1000, 5), (7, 5)):
        monkeypatch.setattr(substring, "BATCH_ROWS", batch_rows)
        monkeypatch.setattr(substring, "LONGEST_RUN", longest_run)
        got = substring.without_repeats(table, keep_layout=False, counts="counts").collect()
        assert {r.doc_id: (r.counts.n_words, r.text.split(" ") if r.text else []) for r in got} == want
        assert all(r.counts.n_removed == r.counts.n_words - len(want[r.doc_id][1]) for r in got)


def test_layout_other_columns_and_odd_rows(spark):
    text = " ".join(map(str, range(20)))
    rows = [(1, text, "a"), (1, text, "a"), (2, "x  " + text, "b"), (3, "two\n\nlines", "c"), (4, None, None), (None, text, "d"), (None, text, "e")]
    got = substring.without_repeats(spark.createDataFrame(rows, "doc_id int, text string, counts string"))
    assert got.columns == ["doc_id", "text", "counts"]
    want = [*rows[:2], (2, "x", "b"), *rows[3:]]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_no_documents(spark):
    assert substring.without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
