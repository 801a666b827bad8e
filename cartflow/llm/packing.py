"""Packing of tokenised documents into sequences of a fixed capacity.

Documents longer than the capacity are cut into full pieces and a shorter first one. Pieces
above a third of the capacity fit at most twice into a sequence; they are matched greedily,
the longest first, each with the longest partner that still fits. The smaller ones then go,
longest first, into the sequence whose gap they leave smallest.

Only the number of pieces of each length decides the plan, so it is made from a table of at
most ``capacity`` counts. A step of the plan says: so many pieces of one length, from this
place in their numbering on, go to consecutive sequences at this offset. Spark numbers the
pieces and looks up each one's step.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.llm.bpe import WordEncoder
from cartflow.llm.common import numbered, slices, stored

CAPACITY = 2048
END_OF_DOCUMENT = 0
SPACE = "\u0120"  # how byte-level vocabularies write a leading space
JOINED_WORDS = 256
NUMBERS = 1 << 48  # more than there are pieces of one length


class WordTokenizer(WordEncoder):
    """Token ids by a tokenizer file."""

    cache_words = 300_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.starts_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.starts_word[[i for token, i in vocabulary.items() if token[0] == SPACE]] = True
        super().__init__()

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Words that begin with one space are encoded many at a time, since no token reaches over
        a space; the ids are cut again where a token begins with one."""
        plain = [i for i, w in enumerate(words) if w.rfind(" ") == 0 and len(w) > 1 and not w[1].isspace()]
        out = [b""] * len(words)
        for start in range(0, len(plain), JOINED_WORDS):
            part = plain[start : start + JOINED_WORDS]
            ids = np.array(self.encode_all(["".join(map(words.__getitem__, part))])[0], "<u4")
            cuts = (4 * np.flatnonzero(self.starts_word[ids])).tolist()
            raw = ids.tobytes()
            for i, a, b in zip(part, cuts, [*cuts[1:], len(raw)]):
                out[i] = raw[a:b]
        others = sorted(set(range(len(words))).difference(plain))
        for start in range(0, len(others), 1024):
            part = others[start : start + 1024]
            for i, ids in zip(part, self.encode_all([words[i] for i in part])):
                out[i] = array("I", ids).tobytes()
        return out

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(1)
def tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids) of every document, ``ids`` being the piece's token
    ids as little-endian 32-bit numbers.

    A document is its text's ids and an end mark, so a null or empty text is one token long.
    Only documents over ``capacity`` are cut; their first piece takes what full pieces leave.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work, end = tokenizer(tokenizer_path), END_OF_DOCUMENT.to_bytes(4, "little")
        for batch in slices(batches):
            rows = []
            texts = [x or "" for x in batch.column(1).to_pylist()]
            for doc_id, ids in zip(batch.column(0).to_pylist(), work.encode(texts)):
                ids += end
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(doc_id, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = list(zip(*rows))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Steps (length, first, n, sequence, offset): the pieces of this length numbered from
    ``first`` on, n of them, go to the n sequences from ``sequence`` on, at ``offset``."""
    left = {length: n for length, n in counts.items() if n}
    used: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> runs of sequences (first, how many)
    sizes: list[int] = []  # the gaps there are, in order
    plan, sequences = [], 0

    def place(length: int, n: int, sequence: int, offset: int) -> None:
        plan.append((length, used[length], n, sequence, offset))
        used[length] += n
        left[length] -= n

    def leave(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                insort(sizes, gap)
                gaps[gap] = []
            gaps[gap].append((sequence, n))

    large = sorted((x for x in left if 3 * x > capacity), reverse=True)
    for length in large:
        for partner in [x for x in large if x <= min(length, capacity - length)]:
            n = left[length] // 2 if partner == length else min(left[length], left[partner])
            if n:
                place(length, n, sequences, 0)
                place(partner, n, sequences, length)
                leave(capacity - length - partner, sequences, n)
                sequences += n
        if n := left[length]:
            place(length, n, sequences, 0)
            leave(capacity - length, sequences, n)
            sequences += n

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            fit = bisect_left(sizes, length)
            if fit == len(sizes):
                layers = min(capacity // length, left[length])
                n = left[length] // layers
                for layer in range(layers):
                    place(length, n, sequences, layer * length)
                leave(capacity - layers * length, sequences, n)
                sequences += n
                continue
            gap = sizes[fit]
            first, n = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[fit]
            taken = min(n, left[length])
            place(length, taken, first, capacity - gap)
            leave(gap, first + taken, n - taken)
            leave(gap - length, first, taken)
    return plan


def pack(items: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    Rows of one sequence fill it from offset 0 without gaps. Items may repeat or hold nulls in
    other columns; a column that is already called ``sequence_id`` or ``offset`` is replaced.
    """
    items = stored(items.drop("sequence_id", "offset"))
    counts = {r.length: r.n for r in items.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = np.array(packing_plan(counts, capacity), np.int64).reshape(-1, 5)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    lengths, firsts, _, sequences, offsets = plan.T
    starts = lengths * NUMBERS + firsts
    # Binary values take part by their hash, so that token ids aren't shuffled twice.
    binary = {f.name for f in items.schema if isinstance(f.dataType, T.BinaryType)}
    order = F.struct(*(F.xxhash64(f"`{c}`").alias(c) if c in binary else F.col(f"`{c}`") for c in items.columns))
    ranked = numbered(items.withColumn("packing_order", order), ["length"], "packing_order", "packing_number")
    ranked = ranked.select(*items.columns, "packing_number")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("packing_number").to_numpy()
            step = np.searchsorted(starts, batch.column("length").to_numpy() * NUMBERS + number, "right") - 1
            found = [pa.array(sequences[step] + number - firsts[step]), pa.array(offsets[step])]
            kept = batch.columns[:-1]
            yield pa.record_batch([*kept, *found], [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = T.StructType([*items.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return ranked.mapInArrow(run, schema)
