"""URL verdicts and filter cascades against direct look-ups, on made-up URLs."""

from __future__ import annotations

import numpy as np
import pytest

from cartflow.llm import cascade, urls

RULES = [("org", "/", "allow"), ("b.org", "/es/", "block"), ("a.b.org", "/", "allow"), ("com", "/de/", "block"), ("com", "/de/", "allow"), (None, "/", "block")]
URLS = [
    "http://a.b.org/es/1", "https://x.A.B.org/es/1?q", "http://b.org/es/", "http://b.org", "http://bb.org/es/1#top", "http://borg/x",
    "ftp://u.com/de/", "u.com/de/", None, "", "://", "http://spam.u.com?x=/de/", "http://v.spam.u.com/de/1", "http://u.com/d\u00e9/", "http://ex.com:80/de/",
    "http://b.org/es/" + "long/" * 5000, "http://one.com/a://two.org/", "http://org./", "http://spam.u.com",
]


def expected(url):
    if "://" not in (url or ""):
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = rest
    for mark in "/?#":
        host = host.split(mark)[0]
    path = rest[len(host) :].split("?")[0].split("#")[0]
    host = host.lower()
    under = lambda domain: host == domain or host.endswith("." + domain)
    fits = [(h + p, v) for h, p, v in RULES if h and under(h) and path.startswith(p)]
    if fits:
        best = max(fits, key=lambda r: (len(r[0]), r[1]))
        return host, path, *best
    return host, path, None, "block" if under("spam.u.com") else "allow"


@pytest.mark.parametrize("filter_bytes,bucket_keys", [(1 << 20, 1 << 20), (1, 8)])
def test_verdicts_match_direct_lookup(spark, filter_bytes, bucket_keys):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS * 2)], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    blocked = spark.createDataFrame([("spam.u.com",), (None,), ("unseen.net",)], "host string")
    got = urls.judge(pages, rules, blocked, filter_bytes, bucket_keys).collect()
    assert sorted(map(tuple, got)) == sorted((i, *expected(u)) for i, u in enumerate(URLS * 2))


def test_no_pages_and_no_lists(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    rules, blocked = spark.createDataFrame([], "host string, path string, verdict string"), spark.createDataFrame([], "host string")
    assert urls.judge(pages, rules, blocked).first().verdict == "allow"
    assert urls.judge(pages.limit(0), rules, blocked).count() == 0


def test_listed_domains_start_at_the_telling_part(spark):
    # made-up hosts
    hosts = ["www.best-casino.example.com", "casino", "casinos.example.com", "a.poker.b.spam.org", "x.org"]
    pages = spark.createDataFrame([(f"http://{h}/1",) for h in hosts] + [(None,)], "url string")
    assert {r.host for r in urls.listed_domains(pages).collect()} == {"best-casino.example.com", "casino", "poker.b.spam.org"}


@pytest.mark.parametrize("listed,others", [(0, 10), (1, 0), (1, 50_000), (3000, 3000), (5000, 20)])
def test_cascade_is_exact(listed, others):
    keys = np.random.default_rng(1).integers(0, 2**64, (listed + others, 2), np.uint64)
    levels = cascade.build(keys[:listed], keys[listed:])
    assert (cascade.contains(levels, keys) == (np.arange(len(keys)) < listed)).all()
    assert sum(len(bits) for _, bits in levels) < 4 * listed + 64
