"""Allow and block verdicts for web pages by their URLs.

Rules name a host and the start of a path; they hold for the host and all its subdomains, and
the longest rule that fits a URL decides. Pages without a rule are blocked if their host, or a
domain above it, stands on a block list, and allowed otherwise.

Everything a rule or the list could say about a page is a key: one of its host's domains with
one of the path's starts. All pages together have a finite set of such keys, so cascades of
Bloom filters answer for each page exactly which of its keys are listed, however long the lists,
without a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.llm.cascade import BUCKET_KEYS, bucket_of, cascades, contains, hashed
from cartflow.llm.common import slices, stored

#: Parts of host names that tell of trades a training corpus does without.
BLOCKED_NAMES = ["adult", "ads", "bet", "bets", "casino", "escort", "loans", "pharmacy", "pills", "poker", "porn", "slots", "spam", "viagra", "xxx"]
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FILTER_BYTES = 64 << 20  # of filters in a task's memory at once
KEY_ROWS = 4096


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """(host, path) of a URL; both are empty without a ``://``. The host's A-Z become a-z."""
    url = F.coalesce(F.col(url).cast("string") if isinstance(url, str) else url, F.lit(""))
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, CAPITALS, SMALL), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def listed_domains(pages: DataFrame, names: list[str] = BLOCKED_NAMES) -> DataFrame:
    """(host): domains of ``pages`` with one of ``names`` as a whole word in them, down from the
    part of the host that holds it."""
    word = "|".join(names)
    host, _ = url_parts("url")
    found = F.regexp_extract(host, rf"(?:^|\.)((?:[^.]*-)?(?:{word})(?:-[^.]*)?(?:\..*)?)$", 1)
    return pages.select(found.alias("host")).where("host != ''").distinct()


def domains(host: str) -> list[str]:
    """The host and every domain above it, longest first."""
    parts = host.split(".")
    return [".".join(parts[i:]) for i in range(len(parts))]


def page_keys(host: str, path: str, lengths: list[int]) -> list[str]:
    """All keys a rule could have that fits this page, longest first and longer hosts first among
    equals. ``lengths`` are those of the rules' paths."""
    starts = [path[:n] for n in lengths if n <= len(path)]
    return sorted((d + s for d in domains(host) for s in starts), key=len, reverse=True)


def hashed_keys(keys: DataFrame, column: str) -> DataFrame:
    """``keys`` with the hash of ``column`` in its place, as ``low`` and ``high``."""
    others = [c for c in keys.columns if c != column]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = hashed(batch.column(column).to_pylist()).view(np.int64)
            yield pa.record_batch([*(batch.column(c) for c in others), *map(pa.array, np.ascontiguousarray(found.T))], [*others, "low", "high"])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in keys.select(*others).schema]
    return keys.mapInArrow(run, ", ".join([*kinds, "low long", "high long"]))


def judge(
    pages: DataFrame, rules: DataFrame, blocked: DataFrame, filter_bytes: int = FILTER_BYTES, bucket_keys: int = BUCKET_KEYS
) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages`` (page_id, url).

    ``rules`` has ``host``, ``path`` and ``verdict``, ``allow`` or ``block``; a rule that says both
    blocks. ``blocked`` has a ``host`` for each listed domain. Null fields there match nothing.
    ``rule`` is the deciding rule's host and path, null without one. Pages with a null URL, or
    one without ``://``, have an empty host and path and are allowed. Repeated pages are judged
    alike; other columns aren't read.
    """
    spark = pages.sparkSession
    known = rules.where("host is not null and path is not null")
    lengths = sorted({0, *(r.n for r in known.select(F.length("path").alias("n")).distinct().collect())}, reverse=True)
    entries = known.select(F.concat("host", "path").alias("key"), F.col("verdict").alias("list"))
    entries = entries.union(blocked.where("host is not null").select("host", F.lit("listed")))

    host, path = url_parts("url")
    nothing = [F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"), F.lit(False).alias("listed")]
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), *nothing)

    def all_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, KEY_ROWS):
            keys = {k for h, p in zip(*(c.to_pylist() for c in batch.columns)) for k in page_keys(h, p, lengths)}
            yield pa.record_batch([*map(pa.array, np.ascontiguousarray(hashed(keys).view(np.int64).T))], ["low", "high"])

    universe = stored(judged.select("host", "path").mapInArrow(all_keys, "low long, high long").distinct())
    buckets = universe.count() // bucket_keys + 1
    filters = stored(cascades(universe, hashed_keys(entries, "key"), buckets))
    size = F.aggregate("filters", F.lit(0).cast("long"), lambda n, x: n + F.length(x))
    sizes = sorted(tuple(r) for r in filters.groupBy("bucket").agg(F.sum(size)).collect())

    # The filters of as many buckets as fit are sent along; more of them take more passes.
    passes, room = [[]], filter_bytes
    for bucket, n in sizes:
        if n > room and passes[-1]:
            passes.append([])
            room = filter_bytes
        passes[-1].append(bucket)
        room -= n
    for i, chosen in enumerate(passes):
        rows = filters.where(F.col("bucket").between(chosen[0], chosen[-1])).collect() if chosen else []
        sent = spark.sparkContext.broadcast({
            (r.list, r.bucket): [(h, np.frombuffer(f, np.uint8)) for h, f in zip(r.hashes, r.filters)] for r in rows
        })
        judged = judged.mapInArrow(asked_of(sent, lengths, buckets), judged.schema)
        if i + 1 < len(passes):
            judged = stored(judged)
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))


def asked_of(sent, lengths: list[int], buckets: int):
    """A function for mapInArrow that puts each page's keys to the filters ``sent``, and takes over
    a rule that goes before the one found so far."""

    def members(keys: list[str]) -> dict[str, set[str]]:
        hashes = hashed(keys)
        bucket = bucket_of(hashes, buckets)
        found: dict[str, set[str]] = {"allow": set(), "block": set(), "listed": set()}
        for (name, number), levels in sent.value.items():
            here = np.flatnonzero(bucket == number)
            found[name].update(keys[i] for i in here[contains(levels, hashes[here])])
        return found

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, KEY_ROWS):
            rows = list(zip(*(c.to_pylist() for c in batch.columns[1:])))
            asked = [page_keys(h, p, lengths) for h, p, *_ in rows]
            found = members(sorted(set().union(*asked)))
            ruled = found["allow"] | found["block"]
            out = []
            for keys, (_, _, rule, verdict, listed) in zip(asked, rows):
                best = next((k for k in keys if k in ruled), None)
                if best is not None and (rule is None or keys.index(best) < keys.index(rule)):
                    rule, verdict = best, "block" if best in found["block"] else "allow"
                out.append((rule, verdict, listed or not found["listed"].isdisjoint(keys)))
            columns = [pa.array(c, k) for c, k in zip(zip(*out), (pa.string(), pa.string(), pa.bool_()))]
            yield pa.record_batch([*batch.columns[:3], *columns], batch.schema.names)

    return run
