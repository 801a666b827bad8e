"""Removal of long word sequences that repeat across documents.

A window is 13 consecutive words. A word goes if it lies in a window whose words also start
in a document with a smaller doc_id. Windows are compared by hashes, after a filter by short word
sequences:

1. Each window is represented by the one of its 5-word sequences that hashes lowest. Only about
   a fifth of all sequences are chosen, yet equal windows always choose the same one.
2. Chosen sequences that occur in several documents are joined back to their documents. Windows
   without one can't repeat and are ruled out.
3. The windows left look up their source, the first place with the same hash, and count only if
   a second hash taken at the source's coordinates agrees as well.

Each batch settles its own repeats before the shuffle, and neighbouring windows it has settled
travel as one run. So a passage that a third of all documents share sends its windows once for
each batch, and one short row for each document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from cartflow.llm.common import by_bytes, slices, spare_name, utf8

WINDOW_WORDS = 13
EDGE_WORDS = 5
BATCH_ROWS = 2500
BATCH_BYTES = 12 << 20  # of text, so that long ones don't add up
CHECK_BITS = 23
LONGEST_RUN = 1 << 22  # windows in one row, fewer than fit into the check's bits
RUN = 1 << CHECK_BITS
LAST = np.uint64(2**64 - 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """A reversible scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slide(x: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` (minimum or maximum) over each ``width`` neighbours, from every place on."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = best(x[:-step], x[step:])
        done += step
    return x


class Words:
    """Word hashes of a batch of texts laid end to end, and the k-mers and windows over them."""

    def __init__(self, texts: list[bytes], window: int = WINDOW_WORDS, edge: int = EDGE_WORDS):
        words = [t.split() for t in texts]
        self.counts = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.counts) - self.counts
        n = int(self.counts.sum())
        self.doc = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = np.fromiter((h for w in words for h in map(xxh3_64_intdigest, w)), np.uint64, n)
        self.window, self.edge = window, edge
        spans = max(0, n - window + 1)
        self.whole = self.doc[:spans] == self.doc[window - 1 :][:spans]
        self.edges = self.grams(edge, 0x9E3779B97F4A7C15)
        self.lowest = slide(self.edges, window - edge + 1, np.minimum) if spans else self.edges[:0]

    def grams(self, size: int, factor: int) -> np.ndarray:
        """A hash of each ``size`` neighbouring words."""
        n = max(0, len(self.hashes) - size + 1)
        out = np.zeros(n, np.uint64)
        for i in range(size):
            out = out * np.uint64(factor) + self.hashes[i : i + n]
        return mixed(out)

    def chosen(self) -> np.ndarray:
        """Places of the edges that represent a window."""
        width = self.window - self.edge
        asked = np.concatenate([np.zeros(width, np.uint64), np.where(self.whole, self.lowest, 0), np.zeros(width, np.uint64)])
        return np.flatnonzero(slide(asked, width + 1, np.maximum) == self.edges) if len(self.lowest) else np.zeros(0, np.int64)

    def on_paths(self, repeated: np.ndarray) -> np.ndarray:
        """Starts of the windows whose edge is at one of the ``repeated`` places."""
        marked = np.full(len(self.edges), LAST)
        marked[repeated] = self.edges[repeated]
        lowest = slide(marked, self.window - self.edge + 1, np.minimum)
        return np.flatnonzero(self.whole & (lowest == self.lowest)) if len(self.lowest) else np.zeros(0, np.int64)


def first_of_batch(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the smallest document of the batch with its key, and the number of documents
    (1, or 2 for more) that have it."""
    order = np.lexsort((doc, key))
    k, d = key[order], doc[order]
    new = np.concatenate([[True], k[1:] != k[:-1]]) if len(k) else np.zeros(0, bool)
    group = np.cumsum(new) - 1
    first, last = d[new], d[np.concatenate([new[1:], [True]])] if len(k) else d
    low, many = np.empty_like(d), np.empty(len(d), np.int64)
    low[order], many[order] = first[group], 1 + (first != last)[group]
    return low, many


def shared_edges(docs: DataFrame) -> DataFrame:
    """(doc_id, places): the places of each document's edges that other documents have too."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(slices(batches, BATCH_ROWS), "text", BATCH_BYTES):
            words = Words(utf8(batch.column(1)))
            at = words.chosen()
            doc, key = batch.column(0).to_numpy()[words.doc[at]], words.edges[at]
            low, many = first_of_batch(key, doc)
            settled = many > 1
            # The first document's row of a settled edge keeps the key, to tell other batches; the rest
            # are done and go by document, which packs well.
            alone = np.where(settled & (doc != low), doc.view(np.uint64), key)
            spot = 2 * (at - words.starts[words.doc[at]]) + settled
            yield pa.record_batch([pa.array(alone.view(np.int64)), pa.array(doc), pa.array(spot.astype(np.int32))], ["key", "doc_id", "spot"])

    # Columns are few and narrow because every edge goes through the shuffle: spot is twice the
    # place, plus one if the batch has settled that the edge is shared.
    rows = docs.select("doc_id", "text").mapInArrow(run, "key long, doc_id long, spot int")
    same = Window.partitionBy("key")
    spread = rows.withColumn("low", F.min("doc_id").over(same)).withColumn("high", F.max("doc_id").over(same))
    return spread.where("spot % 2 = 1 or low < high").groupBy("doc_id").agg(F.collect_list(F.expr("spot div 2").cast("int")).alias("places"))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, runs): the windows of each document that also start in a document with a smaller
    doc_id, as runs of neighbours: the first one's place times RUN, plus their number."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(slices(batches, BATCH_ROWS), "text", BATCH_BYTES):
            words = Words(utf8(batch.column(1)))
            places = batch.column(2)
            lengths = places.value_lengths().to_numpy(zero_copy_only=False)
            at = words.on_paths(places.flatten().to_numpy() + np.repeat(words.starts, lengths))
            doc = batch.column(0).to_numpy()[words.doc[at]]
            key, check = words.grams(words.window, 0xD6E8FEB86659FD93)[at], words.grams(words.window, 0xA0761D6478BD642F)[at]
            low, _ = first_of_batch(key ^ mixed(check), doc)
            settled = low < doc
            place = at - words.starts[words.doc[at]]
            joined = settled[1:] & settled[:-1] & (np.diff(at) == 1) & (np.diff(words.doc[at]) == 0) & (place[1:] % LONGEST_RUN != 0)
            head = np.flatnonzero(np.concatenate([[True], ~joined])[: len(at)])
            length = np.diff(np.append(head, len(at)))
            doc, key, check, settled = doc[head], key[head], check[head], settled[head]
            alone = np.where(settled, doc.view(np.uint64), key)
            detail = np.where(settled, length, (check >> np.uint64(64 - CHECK_BITS)).astype(np.int64))
            spot = place[head] << CHECK_BITS + 1 | detail << 1 | settled
            yield pa.record_batch([pa.array(alone.view(np.int64)), pa.array(doc), pa.array(spot)], ["key", "doc_id", "spot"])

    paths = docs.select("doc_id", "text").join(shared_edges(docs), "doc_id")
    # From the top, spot holds the place, the second hash and a zero; or, for a run of windows
    # that the batch has settled to repeat, the place, their number and a one.
    rows = paths.mapInArrow(run, "key long, doc_id long, spot long")
    # Shuffled before the window adds its sort value, which would travel along.
    rows = rows.repartition("key")
    source = F.min(F.struct("doc_id", "spot")).over(Window.partitionBy("key"))
    detail = (1 << CHECK_BITS + 1) - 2
    agrees = F.col("source.spot").bitwiseXOR(F.col("spot")).bitwiseAND(detail) == 0
    settled = F.col("spot") % 2 == 1
    repeats = settled | ((F.col("source.doc_id") < F.col("doc_id")) & agrees)
    run_of = F.when(settled, F.shiftright("spot", 1)).otherwise(F.shiftright("spot", CHECK_BITS + 1) * RUN + 1)
    found = rows.withColumn("source", source).where(repeats)
    return found.groupBy("doc_id").agg(F.collect_list(run_of).alias("runs"))


def without_repeats(docs: DataFrame, keep_layout: bool = True, counts: str | None = None) -> DataFrame:
    """``docs`` with repeated words cut from ``text``; what is left is joined by single spaces.

    With ``keep_layout``, a text that loses nothing stays as it is. ``counts`` names a column
    to add, which holds ``n_words`` and ``n_removed``. A null text has no words and stays
    null with ``keep_layout``, else becomes empty. Rows without a doc_id are compared with
    nothing; repeated rows of one doc_id count as one document. Other columns are kept.
    """
    known = docs.where("doc_id is not null")
    runs = spare_name(docs, "runs")
    counted = counts or spare_name(docs, "counts")
    windows = repeated_windows(known.select(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    marked = known.join(windows.select("doc_id", F.col("runs").alias(runs)), "doc_id", "left").select(*docs.columns, runs)
    marked = marked.union(docs.where("doc_id is null").withColumn(runs, F.lit(None).cast(marked.schema[runs].dataType)))
    at = docs.columns.index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, total, removed = [], [], []
            for text, found in zip(batch.column(at).cast(pa.binary()).to_pylist(), batch.column(batch.num_columns - 1)):
                words = (text or b"").split()
                gone = 0
                if found.is_valid:
                    starts, length = np.divmod(found.values.to_numpy(), RUN)
                    ends = starts + length - 1 + WINDOW_WORDS
                    edge = np.bincount(starts, minlength=len(words) + 1) - np.bincount(ends, minlength=len(words) + 1)
                    kept = np.cumsum(edge)[:-1] == 0
                    gone = len(words) - int(kept.sum())
                    words = compress(words, kept.tolist())
                texts.append(text if keep_layout and not gone else b" ".join(words))
                total.append(len(text.split()) if text else 0)
                removed.append(gone)
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.binary()).cast(pa.string())
            columns.append(pa.StructArray.from_arrays([pa.array(total, pa.int64()), pa.array(removed, pa.int64())], ["n_words", "n_removed"]))
            yield pa.record_batch(columns, [*batch.schema.names[:-1], counted])

    fields = [T.StructField(f.name, T.StringType() if f.name == "text" else f.dataType) for f in docs.schema]
    numbers = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    out = marked.mapInArrow(run, T.StructType([*fields, T.StructField(counted, numbers)]))
    return out if counts else out.drop(counted)
